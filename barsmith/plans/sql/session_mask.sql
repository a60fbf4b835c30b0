SELECT bar_id, CASE WHEN market_day = 'open' AND hour NOT IN (17, 18, 19, 20) THEN 'open' ELSE 'closed' END AS market_hour FROM bar_feed
