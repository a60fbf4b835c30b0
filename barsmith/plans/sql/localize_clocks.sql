SELECT b.bar_id, b.utc_time, timezone('America/New_York', timezone('UTC', b.utc_time)) AS nyc_time,
       timezone(z.tz, timezone('UTC', b.utc_time)) AS local_time
FROM bar_feed b LEFT JOIN zones z USING (zone)
