WITH {current_bars},
traded AS (
    SELECT contract_name, k AS contract, close_price, greatest(coalesce(buy_vol, 0), 0) + greatest(coalesce(sell_vol, 0), 0) AS volume,
           min(close_price) OVER c AS low, max(close_price) OVER c AS high
    FROM (SELECT f.*, b.buy_vol, b.sell_vol FROM filled f JOIN current_bars b USING (contract_name, local_time))
    WHERE market_hour = 'open' AND close_price IS NOT NULL
    WINDOW c AS (PARTITION BY contract_name, k)
),
levels AS (
    SELECT contract_name, contract, least(coalesce(floor((close_price - low) / nullif(high - low, 0) * 50), 0), 49)::INT AS level,
           any_value(low + (least(coalesce(floor((close_price - low) / nullif(high - low, 0) * 50), 0), 49) + 0.5::DOUBLE) * (high - low) / 50) AS price,
           sum(volume)::BIGINT AS volume
    FROM traded GROUP BY ALL HAVING sum(volume) > 0
),
ranges AS (
    SELECT a.contract_name, a.contract, a.level AS first_level, b.level AS last_level, any_value(a.price) AS value_low, any_value(b.price) AS value_high
    FROM levels a
    JOIN levels b ON a.contract_name = b.contract_name AND a.contract IS NOT DISTINCT FROM b.contract AND a.level <= b.level
    JOIN levels m ON a.contract_name = m.contract_name AND a.contract IS NOT DISTINCT FROM m.contract AND m.level BETWEEN a.level AND b.level
    JOIN (SELECT contract_name, contract, sum(volume) AS total FROM levels GROUP BY ALL) t ON a.contract_name = t.contract_name AND a.contract IS NOT DISTINCT FROM t.contract
    GROUP BY a.contract_name, a.contract, a.level, b.level
    HAVING sum(m.volume) >= 0.7::DOUBLE * any_value(t.total)
),
narrowest AS (
    SELECT * FROM ranges
    QUALIFY row_number() OVER (PARTITION BY contract_name, contract ORDER BY last_level - first_level, first_level) = 1
),
busiest AS (
    SELECT *, sum(volume) OVER (PARTITION BY contract_name, contract)::BIGINT AS total FROM levels
    QUALIFY row_number() OVER (PARTITION BY contract_name, contract ORDER BY volume DESC, level) = 1
)
SELECT b.contract_name, b.contract, b.total AS volume, b.price AS busiest_price, n.value_low, n.value_high
FROM busiest b JOIN narrowest n ON b.contract_name = n.contract_name AND b.contract IS NOT DISTINCT FROM n.contract
