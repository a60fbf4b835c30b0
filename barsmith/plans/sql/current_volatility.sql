-- Weights relative to the series' first bar: right while a series has under 240,000 open bars.
WITH {current_bars},
placed AS (
    SELECT contract_name, local_time, r_adj, row_number() OVER (PARTITION BY contract_name ORDER BY local_time) AS i FROM open_returns
)
SELECT contract_name, local_time, sqrt(sum(r_adj * r_adj * pow(2, i / 240)) OVER run / sum(pow(2, i / 240)) OVER run) AS volatility
FROM placed
WINDOW run AS (PARTITION BY contract_name ORDER BY local_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
