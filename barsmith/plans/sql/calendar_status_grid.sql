WITH {current_bars}
SELECT DISTINCT contract_name, local_time::DATE AS date, market_day,
       (CASE market_day WHEN 'closed' THEN -100 WHEN 'holiday' THEN 0 WHEN 'open' THEN 100 END)::INTEGER AS code
FROM current_bars WHERE year(local_time) = (SELECT max(year(local_time)) FROM current_bars)
