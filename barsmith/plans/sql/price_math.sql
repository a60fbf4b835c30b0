WITH p AS (SELECT bar_id, CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS o, CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS h, CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS l, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS c FROM bar_feed)
SELECT bar_id, (h - l) / nullif(c, 0) AS ratio, 100 * (c / nullif(o, 0) - 1) AS pct, abs(c - o) AS abs_body,
       round_even(c::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS rounded,
       (coalesce(o, 0) + coalesce(h, 0) + coalesce(l, 0) + coalesce(c, 0))
         / nullif((o IS NOT NULL)::INT + (h IS NOT NULL)::INT + (l IS NOT NULL)::INT + (c IS NOT NULL)::INT, 0) AS mean_ohlc
FROM p
