WITH {current_bars}, anchor_open AS (SELECT DISTINCT date FROM market_days WHERE zone = 'NYC' AND market_day = 'open'),
kept AS (
    SELECT a.* FROM adjusted a
    WHERE timezone('America/New_York', timezone('America/New_York', a.local_time)) = a.local_time
      AND hour(a.local_time) NOT IN (17, 18, 19, 20)
      AND a.local_time::DATE IN (SELECT date FROM anchor_open)
), wr AS (
SELECT contract_name, local_time::DATE AS date,
       arg_max(adj, local_time) / arg_min(adj, local_time) - 1 AS value
FROM kept WHERE hour(local_time) >= 9 AND hour(local_time) < 12
GROUP BY ALL HAVING min(local_time) < max(local_time)) SELECT contract_name, 100 * avg(value) AS value FROM wr GROUP BY contract_name
