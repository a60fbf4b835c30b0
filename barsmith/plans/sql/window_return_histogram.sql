WITH {current_bars}, anchor_open AS (SELECT DISTINCT date FROM market_days WHERE zone = 'NYC' AND market_day = 'open'),
kept AS (
    SELECT a.* FROM adjusted a
    WHERE timezone('America/New_York', timezone('America/New_York', a.local_time)) = a.local_time
      AND hour(a.local_time) NOT IN (17, 18, 19, 20)
      AND a.local_time::DATE IN (SELECT date FROM anchor_open)
), wr AS (
SELECT contract_name, local_time::DATE AS date,
       arg_max(adj, local_time) / arg_min(adj, local_time) - 1 AS value
FROM kept WHERE hour(local_time) >= 9 AND hour(local_time) < 12
GROUP BY ALL HAVING min(local_time) < max(local_time)), vals AS (SELECT contract_name, value * 100 AS v FROM wr),
bounds AS (SELECT contract_name, min(v) AS lo, max(v) AS hi, avg(v) AS mean FROM vals WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
binned AS (
    SELECT vals.contract_name, b.lo, b.hi, b.mean,
           CASE WHEN b.hi = b.lo THEN 1 ELSE len(list_filter(range(1, 31), lambda i: i = 1 OR b.lo + (i - 1) * ((b.hi - b.lo) / 30.0) <= v)) END AS bin
    FROM vals JOIN bounds b USING (contract_name) WHERE v IS NOT NULL AND NOT isnan(v))
SELECT contract_name, bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30.0) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30.0) END AS bin_hi,
       count(*) AS count, any_value(mean) AS mean
FROM binned GROUP BY contract_name, bin, lo, hi
