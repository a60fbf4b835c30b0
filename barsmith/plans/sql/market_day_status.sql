WITH k AS (SELECT DISTINCT contract_name, zone, local_time::DATE AS date FROM bar_feed),
listed AS (SELECT zone, date, min(market_day) AS s FROM market_days WHERE market_day IN ('open', 'holiday') GROUP BY ALL)
SELECT k.contract_name, k.date, coalesce(listed.s, 'closed') AS market_day FROM k LEFT JOIN listed USING (zone, date)
