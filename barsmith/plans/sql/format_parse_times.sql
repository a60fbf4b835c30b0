SELECT bar_id, strftime(local_time, '%Y-%m-%d %H:%M') AS text,
       date_trunc('minute', local_time) AS parsed, date_trunc('hour', local_time) AS hour_start,
       date_trunc('day', local_time)::TIMESTAMP AS day_start, local_time + INTERVAL 5 MINUTE AS plus5,
       local_time - INTERVAL 2 YEAR AS minus2y
FROM bar_feed
