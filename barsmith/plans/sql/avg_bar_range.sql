WITH {current_bars}, br AS (SELECT contract_name, roll, (h - l) / nullif(c, 0) AS v FROM ohlc)
SELECT contract_name, avg(v) FILTER (WHERE roll = 'adj') AS adj, avg(v) FILTER (WHERE roll = 'unadj') AS unadj
FROM br GROUP BY contract_name
