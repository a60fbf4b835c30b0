WITH {current_bars},
days AS (
    SELECT contract_name, CAST(local_time AS DATE) AS date, arg_max(adj, local_time) AS price FROM adjusted GROUP BY ALL
),
averaged AS (
    SELECT *, avg(price) OVER past AS mean, count(*) OVER past AS seen,
           lag(price) OVER (PARTITION BY contract_name ORDER BY date) AS earlier
    FROM days WINDOW past AS (PARTITION BY contract_name ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
signals AS (
    SELECT *, CASE WHEN seen < 10 THEN NULL WHEN abs(price - mean) <= 1e-9 * abs(mean) THEN 0 ELSE sign(price - mean) END AS signal
    FROM averaged
),
held AS (
    SELECT *, lag(signal) OVER (PARTITION BY contract_name ORDER BY date) AS position FROM signals
),
dates AS (
    SELECT date, count(*) AS series, avg(position * coalesce(price / nullif(earlier, 0) - 1, 0)) AS rtn
    FROM held WHERE position IS NOT NULL GROUP BY date
)
SELECT *, product(1 + rtn) OVER (ORDER BY date) AS value FROM dates
