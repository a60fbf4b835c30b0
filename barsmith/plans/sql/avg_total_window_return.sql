WITH {current_bars}, anchor_open AS (SELECT DISTINCT date FROM market_days WHERE zone = 'NYC' AND market_day = 'open'),
kept AS (
    SELECT a.* FROM adjusted a
    WHERE timezone('America/New_York', timezone('America/New_York', a.local_time)) = a.local_time
      AND hour(a.local_time) NOT IN (17, 18, 19, 20)
      AND a.local_time::DATE IN (SELECT date FROM anchor_open)
), tw AS (
SELECT contract_name, local_time::DATE AS date, 'adj' AS roll,
       100 * (arg_max(adj, local_time) / arg_min(adj, local_time) - 1) AS rtn
FROM kept WHERE hour(local_time) IN (9, 12) GROUP BY ALL HAVING min(local_time) < max(local_time)
UNION ALL
SELECT contract_name, local_time::DATE AS date, 'unadj' AS roll,
       100 * (arg_max(unadj, local_time) / arg_min(unadj, local_time) - 1) AS rtn
FROM kept WHERE hour(local_time) IN (9, 12) GROUP BY ALL HAVING min(local_time) < max(local_time)) SELECT contract_name, roll, avg(rtn) AS rtn FROM tw GROUP BY ALL
