WITH {current_bars}, ohlc_t AS (
    SELECT contract_name, local_time, utc_time, 'adj' AS roll, high_price + spread AS h, low_price + spread AS l, close_price + spread AS c FROM wide
    UNION ALL SELECT contract_name, local_time, utc_time, 'unadj', high_price, low_price, close_price FROM wide), aligned AS (
    SELECT 'NYC' AS "window", contract_name, local_time AS t, roll, h, l, c FROM ohlc_t WHERE hour(local_time) BETWEEN 9 AND 12
    UNION ALL
    SELECT 'London', contract_name, timezone('Europe/London', timezone('UTC', utc_time)), roll, h, l, c FROM ohlc_t
    WHERE hour(timezone('Europe/London', timezone('UTC', utc_time))) BETWEEN 8 AND 12
), ranges AS (
    SELECT "window", contract_name, t::DATE AS date, roll,
           (max(h) - min(l)) / nullif(arg_max(c, t) FILTER (WHERE c IS NOT NULL), 0) AS true_range
    FROM aligned WHERE t::DATE >= DATE '2022-01-01' GROUP BY ALL
), rolled AS (
    SELECT *, avg(true_range) OVER w AS rolling_ma, count(true_range) OVER w AS n FROM ranges
    WINDOW w AS (PARTITION BY "window", contract_name, roll ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT "window", contract_name, date, roll, true_range, rolling_ma FROM rolled WHERE n = 10
