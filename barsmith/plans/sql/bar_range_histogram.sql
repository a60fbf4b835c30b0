WITH {current_bars}, vals AS (SELECT contract_name, roll, (h - l) / nullif(c, 0) AS v FROM ohlc),
bounds AS (SELECT contract_name, roll, min(v) AS lo, max(v) AS hi, avg(v) AS mean FROM vals WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
binned AS (
    SELECT vals.contract_name, vals.roll, b.lo, b.hi, b.mean,
           CASE WHEN b.hi = b.lo THEN 1 ELSE len(list_filter(range(1, 31), lambda i: i = 1 OR b.lo + (i - 1) * ((b.hi - b.lo) / 30.0) <= v)) END AS bin
    FROM vals JOIN bounds b USING (contract_name, roll) WHERE v IS NOT NULL AND NOT isnan(v))
SELECT contract_name, roll, bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30.0) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30.0) END AS bin_hi,
       count(*) AS count, any_value(mean) AS mean
FROM binned GROUP BY contract_name, roll, bin, lo, hi
