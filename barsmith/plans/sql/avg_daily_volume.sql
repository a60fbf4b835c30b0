WITH {current_bars}, dv AS (
SELECT contract_name, local_time::DATE AS date, sum(buy_vol)::BIGINT AS buy_vol, sum(sell_vol)::BIGINT AS sell_vol
FROM current_bars WHERE market_hour = 'open' GROUP BY ALL) SELECT contract_name, avg(buy_vol) AS buy_vol, avg(sell_vol) AS sell_vol FROM dv GROUP BY contract_name
