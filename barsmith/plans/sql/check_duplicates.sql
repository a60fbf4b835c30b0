SELECT * FROM (
SELECT contract_name, local_time, 'zone' AS "column", count(*) FILTER (WHERE zone IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'contract' AS "column", count(*) FILTER (WHERE contract IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'utc_time' AS "column", count(*) FILTER (WHERE utc_time IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'nyc_time' AS "column", count(*) FILTER (WHERE nyc_time IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'weekday' AS "column", count(*) FILTER (WHERE weekday IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'market_day' AS "column", count(*) FILTER (WHERE market_day IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'hour' AS "column", count(*) FILTER (WHERE hour IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'market_hour' AS "column", count(*) FILTER (WHERE market_hour IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'quarter' AS "column", count(*) FILTER (WHERE quarter IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'open_price' AS "column", count(*) FILTER (WHERE open_price IS NOT NULL AND NOT isnan(open_price)) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'high_price' AS "column", count(*) FILTER (WHERE high_price IS NOT NULL AND NOT isnan(high_price)) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'low_price' AS "column", count(*) FILTER (WHERE low_price IS NOT NULL AND NOT isnan(low_price)) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'close_price' AS "column", count(*) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price)) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'buy_vol' AS "column", count(*) FILTER (WHERE buy_vol IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
UNION ALL
SELECT contract_name, local_time, 'sell_vol' AS "column", count(*) FILTER (WHERE sell_vol IS NOT NULL) AS n FROM bar_feed GROUP BY contract_name, local_time
) WHERE n <> 1
