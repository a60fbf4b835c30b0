WITH {current_bars}, daily AS (
SELECT contract_name, roll, local_time::DATE AS local_date,
       arg_min(o, local_time) FILTER (WHERE o IS NOT NULL) AS open_price,
       max(h) AS high_price, min(l) AS low_price,
       arg_max(c, local_time) FILTER (WHERE c IS NOT NULL) AS close_price
FROM ohlc GROUP BY ALL), dr AS (
SELECT contract_name, roll, (high_price - low_price) / nullif(close_price, 0) AS v FROM daily)
SELECT contract_name, avg(v) FILTER (WHERE roll = 'adj') AS adj, avg(v) FILTER (WHERE roll = 'unadj') AS unadj
FROM dr GROUP BY contract_name
