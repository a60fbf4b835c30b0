WITH {current_bars}, per_day AS (
    SELECT contract_name, local_time::DATE AS date, count(DISTINCT hour(local_time)) AS hours
    FROM current_bars WHERE market_hour = 'open' GROUP BY contract_name, local_time::DATE
)
SELECT * FROM per_day
WHERE hours <> 20 AND date <> (SELECT min(local_time::DATE) FROM current_bars)
