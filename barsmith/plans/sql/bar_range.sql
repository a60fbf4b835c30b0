WITH {current_bars}
SELECT contract_name, local_time, roll, (h - l) / nullif(c, 0) AS price_range FROM ohlc
