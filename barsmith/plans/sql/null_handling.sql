WITH p AS (SELECT bar_id, CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS o, CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS h, CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS l, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS c, buy_vol, sell_vol FROM bar_feed)
SELECT bar_id, coalesce(c, o) AS close_price, coalesce(buy_vol, 0) AS buy_vol, coalesce(sell_vol, 0) AS sell_vol
FROM p WHERE NOT (o IS NULL AND h IS NULL AND l IS NULL AND c IS NULL)
