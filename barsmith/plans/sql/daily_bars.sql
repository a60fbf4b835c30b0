WITH {current_bars}
SELECT contract_name, roll, local_time::DATE AS local_date,
       arg_min(o, local_time) FILTER (WHERE o IS NOT NULL) AS open_price,
       max(h) AS high_price, min(l) AS low_price,
       arg_max(c, local_time) FILTER (WHERE c IS NOT NULL) AS close_price
FROM ohlc GROUP BY contract_name, roll, local_time::DATE
