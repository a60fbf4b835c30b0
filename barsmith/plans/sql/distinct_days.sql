SELECT DISTINCT zone, local_time::DATE AS date, market_day FROM bar_feed
