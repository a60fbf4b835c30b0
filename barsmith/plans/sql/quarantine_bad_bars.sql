WITH {current_bars}, r AS (
    SELECT contract_name, local_time, CASE
        WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL THEN 'null price'
        WHEN buy_vol IS NULL OR sell_vol IS NULL THEN 'null volume'
        WHEN low_price > high_price THEN 'low above high'
        WHEN open_price < low_price OR open_price > high_price THEN 'open outside range'
        WHEN close_price < low_price OR close_price > high_price THEN 'close outside range' END AS reason
    FROM current_bars)
SELECT contract_name, local_time, reason IS NOT NULL AS bad, reason FROM r
