WITH {current_bars}, y AS (SELECT * FROM current_bars WHERE year(local_time) = (SELECT max(year(local_time)) FROM current_bars))
SELECT * FROM y WHERE month(local_time) = (SELECT min(month(local_time)) FROM y)
