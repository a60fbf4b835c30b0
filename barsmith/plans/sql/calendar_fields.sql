SELECT bar_id, local_time::DATE AS date, year(local_time)::INTEGER AS year,
       year(local_time) || 'Q' || quarter(local_time) AS quarter, month(local_time)::INTEGER AS month,
       day(local_time)::INTEGER AS day, hour(local_time)::INTEGER AS hour, (isodow(local_time) - 1)::INTEGER AS weekday
FROM bar_feed
