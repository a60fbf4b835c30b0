WITH {current_bars}
SELECT contract_name, year(local_time::DATE)::INTEGER AS year, count(DISTINCT local_time::DATE) AS days
FROM current_bars WHERE market_day = 'open' GROUP BY ALL HAVING count(DISTINCT local_time::DATE) <> 250
