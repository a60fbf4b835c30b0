SELECT * REPLACE (CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS open_price, CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high_price, CASE WHEN isnan(low_price) THEN NULL ELSE low_price END AS low_price, CASE WHEN isnan(close_price) THEN NULL ELSE close_price END AS close_price) FROM bar_feed
