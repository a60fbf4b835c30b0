WITH {current_bars},
labelled AS (
    SELECT contract_name, local_time, close_price, market_hour,
           last_value(contract IGNORE NULLS) OVER (PARTITION BY contract_name ORDER BY local_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS contract
    FROM current_bars
),
gathered AS (
    SELECT contract_name, local_time, close_price, list(close_price) OVER (PARTITION BY contract_name, contract ORDER BY local_time
               ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS near
    FROM labelled WHERE market_hour = 'open' AND close_price IS NOT NULL
),
centred AS (SELECT *, list_median(near) AS median_close FROM gathered),
measured AS (SELECT *, list_median(list_transform(near, lambda x: abs(x - median_close))) AS spread FROM centred)
SELECT contract_name, local_time, close_price, median_close, spread, abs(close_price - median_close) > 10 * spread AS outlier
FROM measured
