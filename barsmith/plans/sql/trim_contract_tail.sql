WITH {current_bars}
SELECT contract_name, local_time, contract, close_price FROM (
    SELECT *, max(nyc_time::DATE) OVER (PARTITION BY contract_name, contract) AS last_day
    FROM current_bars WHERE contract IS NOT NULL) WHERE nyc_time::DATE < last_day
