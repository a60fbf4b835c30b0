WITH {current_bars}, clocks AS (
    SELECT 'NYC' AS "window", contract_name, timezone('America/New_York', timezone('UTC', utc_time)) AS t, buy_vol, sell_vol
    FROM current_bars WHERE market_hour = 'open'
    UNION ALL
    SELECT 'London', contract_name, timezone('Europe/London', timezone('UTC', utc_time)), buy_vol, sell_vol FROM current_bars
), kept AS (
    SELECT * FROM clocks
    WHERE t::DATE >= DATE '2020-01-01'
      AND (("window" = 'NYC' AND hour(t) BETWEEN 9 AND 12) OR ("window" = 'London' AND hour(t) BETWEEN 8 AND 11))
)
SELECT "window", contract_name, t::DATE AS date, sum(nullif(buy_vol, 0))::BIGINT AS buy_vol, sum(nullif(sell_vol, 0))::BIGINT AS sell_vol
FROM kept GROUP BY ALL HAVING sum(nullif(buy_vol, 0)) IS NOT NULL OR sum(nullif(sell_vol, 0)) IS NOT NULL
