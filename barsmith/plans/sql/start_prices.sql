WITH {current_bars}
SELECT contract_name, min(local_time) AS local_time, arg_min(close_price, local_time) AS start_price
FROM current_bars WHERE close_price IS NOT NULL GROUP BY contract_name
