-- Current bars: latest delivery per series and UTC slot, then the earliest
-- UTC slot of a repeated New York time, then of a repeated local time.
feed AS (
    SELECT * REPLACE (
        CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS open_price,
        CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high_price,
        CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS low_price,
        CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price)
    FROM bar_feed
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_name, utc_time ORDER BY received_at DESC, bar_id DESC) AS rn
        FROM feed)
    WHERE rn = 1
),
nyc_checked AS (
    SELECT *, utc_time > min(utc_time) OVER (PARTITION BY contract_name, nyc_time) AS nyc_dup FROM latest
),
local_checked AS (
    SELECT *, min(CASE WHEN NOT nyc_dup THEN utc_time END) OVER (PARTITION BY contract_name, local_time) AS first_local
    FROM nyc_checked
),
current_bars AS (
    SELECT contract_name, zone, contract, utc_time, nyc_time, local_time, weekday, market_day, hour, market_hour,
           quarter, open_price, high_price, low_price, close_price, buy_vol, sell_vol
    FROM local_checked
    WHERE NOT nyc_dup AND utc_time <= first_local
),
-- Roll adjustment of the close on open bars.
filled AS (
    SELECT contract_name, local_time, utc_time, market_hour, open_price, high_price, low_price, close_price,
           last_value(close_price IGNORE NULLS) OVER run AS c,
           last_value(contract IGNORE NULLS) OVER run AS k,
           first_value(close_price IGNORE NULLS) OVER (PARTITION BY contract_name ORDER BY local_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS c0
    FROM current_bars
    WINDOW run AS (PARTITION BY contract_name ORDER BY local_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
returns AS (
    SELECT *, coalesce(c / nullif(lag(c) OVER (PARTITION BY contract_name ORDER BY local_time), 0) - 1, 0) AS r
    FROM filled
),
open_returns AS (
    SELECT *, CASE WHEN local_time = min(local_time) OVER (PARTITION BY contract_name, k) THEN 0 ELSE r END AS r_adj
    FROM returns WHERE market_hour = 'open'
),
adjusted AS (
    SELECT contract_name, local_time, utc_time, k AS contract, open_price, high_price, low_price, close_price,
           c0 * product(1 + r) OVER run AS unadj,
           c0 * product(1 + r_adj) OVER run AS adj
    FROM open_returns
    WHERE c0 IS NOT NULL
    WINDOW run AS (PARTITION BY contract_name ORDER BY local_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
wide AS (
    SELECT *, adj - unadj AS spread FROM adjusted
),
ohlc AS (
    SELECT contract_name, local_time, 'adj' AS roll, open_price + spread AS o, high_price + spread AS h,
           low_price + spread AS l, close_price + spread AS c FROM wide
    UNION ALL
    SELECT contract_name, local_time, 'unadj', open_price, high_price, low_price, close_price FROM wide
)
