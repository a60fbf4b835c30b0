WITH {current_bars}, ev AS (SELECT contract_name, local_time, sum(adjustment) AS a FROM (SELECT DISTINCT contract_name, local_time, adjustment, reason FROM return_events) GROUP BY ALL)
SELECT r.contract_name, r.local_time, r.r + coalesce(ev.a, 0) AS rtn FROM returns r LEFT JOIN ev USING (contract_name, local_time)
