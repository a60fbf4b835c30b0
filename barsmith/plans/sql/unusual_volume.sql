WITH {current_bars},
volumes AS (
    SELECT contract_name, local_time, (greatest(coalesce(buy_vol, 0), 0) + greatest(coalesce(sell_vol, 0), 0))::BIGINT AS volume
    FROM current_bars WHERE market_hour = 'open'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_name, CAST(local_time AS TIME) ORDER BY local_time) AS i FROM volumes
)
SELECT a.contract_name, a.local_time, any_value(a.volume) AS volume, avg(b.volume) AS usual_volume,
       any_value(a.volume) > 0 AND any_value(a.volume) >= 5 * avg(b.volume) AS unusual
FROM ranked a JOIN ranked b ON a.contract_name = b.contract_name AND CAST(a.local_time AS TIME) = CAST(b.local_time AS TIME)
     AND b.i BETWEEN a.i - 20 AND a.i - 1
WHERE a.i > 20
GROUP BY a.contract_name, a.local_time
