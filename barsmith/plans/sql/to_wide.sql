WITH {current_bars}
SELECT contract_name, local_time, (h - l) / nullif(c, 0) AS adj, (high_price - low_price) / nullif(close_price, 0) AS unadj
FROM (SELECT *, high_price + spread AS h, low_price + spread AS l, close_price + spread AS c FROM wide)
