WITH schedule AS (
    WITH q AS (SELECT DISTINCT zone, year(date) AS y, quarter(date) AS qn FROM market_days),
    span AS (SELECT zone, min(date) AS lo, max(date) AS hi FROM market_days GROUP BY zone),
    t AS (SELECT q.zone, y || 'Q' || qn AS quarter, make_date(y, (qn - 1) * 3 + 1, 15) AS target
          FROM q JOIN span USING (zone) WHERE make_date(y, (qn - 1) * 3 + 1, 15) BETWEEN lo AND hi)
    SELECT t.zone, t.quarter, (SELECT min(m.date) FROM market_days m WHERE m.zone = t.zone AND m.market_day = 'open' AND m.date >= t.target) AS roll_date
    FROM t
), universe AS (
    SELECT contract_name, arg_min(zone, bar_id) AS zone FROM bar_feed GROUP BY contract_name
), crolls AS (
    SELECT u.contract_name, s.roll_date,
           u.contract_name || '_' || (row_number() OVER (PARTITION BY u.contract_name ORDER BY s.roll_date) + 1) AS contract
    FROM universe u JOIN (SELECT DISTINCT zone, roll_date FROM schedule WHERE roll_date IS NOT NULL) s USING (zone)
) SELECT * FROM crolls
