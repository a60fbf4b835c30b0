WITH {current_bars},
days AS (
    SELECT contract_name, CAST(local_time AS DATE) AS date, arg_max(adj, local_time) AS price FROM adjusted GROUP BY ALL
),
marked AS (
    SELECT *, max(price) OVER (PARTITION BY contract_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM days
),
flagged AS (
    SELECT *, coalesce(high - price > 1e-9 * abs(high), false) AS under,
           lag(date) OVER w AS previous, lead(date) OVER w AS next, row_number() OVER w AS i
    FROM marked WINDOW w AS (PARTITION BY contract_name ORDER BY date)
),
runs AS (
    SELECT *, i - row_number() OVER (PARTITION BY contract_name ORDER BY date) AS run FROM flagged WHERE under
)
SELECT contract_name, arg_min(previous, date) AS peak_date, min(date) FILTER (price = least) AS trough_date,
       CASE WHEN bool_or(next IS NULL) THEN NULL ELSE max(next) END AS recovery_date,
       count(*) AS days, CASE WHEN max(high) > 0 THEN 1 - min(price) / max(high) END AS depth
FROM (SELECT *, min(price) OVER (PARTITION BY contract_name, run) AS least FROM runs)
GROUP BY contract_name, run
