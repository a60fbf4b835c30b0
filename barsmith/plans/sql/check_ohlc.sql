WITH {current_bars}
SELECT count(*) FILTER (WHERE open_price < low_price) AS open_below_low,
       count(*) FILTER (WHERE open_price > high_price) AS open_above_high,
       count(*) FILTER (WHERE close_price < low_price) AS close_below_low,
       count(*) FILTER (WHERE close_price > high_price) AS close_above_high,
       count(*) FILTER (WHERE low_price > high_price) AS low_above_high
FROM current_bars
