WITH {current_bars}, dv AS (
SELECT contract_name, local_time::DATE AS date, sum(buy_vol)::BIGINT AS buy_vol, sum(sell_vol)::BIGINT AS sell_vol
FROM current_bars WHERE market_hour = 'open' GROUP BY ALL), vals AS (
    SELECT contract_name, 'buy' AS side, buy_vol::DOUBLE AS v FROM dv WHERE date <> (SELECT min(date) FROM dv)
    UNION ALL SELECT contract_name, 'sell', sell_vol::DOUBLE FROM dv WHERE date <> (SELECT min(date) FROM dv)),
bounds AS (SELECT contract_name, side, min(v) AS lo, max(v) AS hi, avg(v) AS mean FROM vals WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
binned AS (
    SELECT vals.contract_name, vals.side, b.lo, b.hi, b.mean,
           CASE WHEN b.hi = b.lo THEN 1 ELSE len(list_filter(range(1, 31), lambda i: i = 1 OR b.lo + (i - 1) * ((b.hi - b.lo) / 30.0) <= v)) END AS bin
    FROM vals JOIN bounds b USING (contract_name, side) WHERE v IS NOT NULL AND NOT isnan(v))
SELECT contract_name, side, bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30.0) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30.0) END AS bin_hi,
       count(*) AS count, any_value(mean) AS mean
FROM binned GROUP BY contract_name, side, bin, lo, hi
