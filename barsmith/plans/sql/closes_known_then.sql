WITH series AS (SELECT contract_name, arg_min(zone, bar_id) AS zone FROM bar_feed GROUP BY ALL),
decisions AS (
    SELECT DISTINCT contract_name, date, timezone('UTC', timezone(tz, date + INTERVAL 17 HOUR)) AS decided_at
    FROM series JOIN zones USING (zone) JOIN market_days USING (zone) WHERE market_day = 'open'
),
closes AS (
    SELECT contract_name, utc_time, received_at, bar_id, CASE WHEN NOT isnan(close_price) THEN close_price END AS c FROM bar_feed
),
known AS (
    SELECT d.contract_name, date, decided_at, utc_time, arg_max({'c': c}, (received_at, bar_id)).c AS c
    FROM decisions d JOIN closes f ON f.contract_name = d.contract_name AND received_at <= decided_at AND utc_time < decided_at
    GROUP BY ALL
),
latest AS (
    SELECT contract_name, date, decided_at, max(utc_time) AS bar_time, arg_max(c, utc_time) AS known_close
    FROM known WHERE c IS NOT NULL GROUP BY ALL
),
today AS (SELECT contract_name, utc_time AS bar_time, arg_max({'c': c}, (received_at, bar_id)).c AS current_close FROM closes GROUP BY ALL)
SELECT contract_name, date, decided_at, bar_time, known_close, current_close FROM latest JOIN today USING (contract_name, bar_time)
