WITH {current_bars}
SELECT min(nyc_time) AS nyc_time, contract FROM current_bars
WHERE contract_name IN ('NYC1', 'Chicago2') AND contract IS NOT NULL GROUP BY contract ORDER BY 1, 2 LIMIT 6
