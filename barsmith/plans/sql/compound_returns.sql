WITH obs AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contract_name, local_time ORDER BY obs_id DESC) AS rn FROM observations) WHERE rn = 1)
SELECT o.contract_name, o.local_time,
       i.start_price * product(1 + coalesce(o.rtn, 0)) OVER (PARTITION BY o.contract_name ORDER BY o.local_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM obs o JOIN instruments i USING (contract_name) WHERE i.start_price IS NOT NULL
