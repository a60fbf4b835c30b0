WITH {current_bars} SELECT * FROM current_bars WHERE year(local_time) = (SELECT max(year(local_time)) FROM current_bars)
