WITH {current_bars}, two AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contract_name, contract ORDER BY local_time) AS rank
                   FROM current_bars WHERE contract IS NOT NULL) WHERE rank <= 2)
SELECT contract_name, contract, min(local_time) AS local_time, max(close_price) FILTER (WHERE rank = 1) AS first_close, avg(close_price) AS mean_close
FROM two GROUP BY ALL
