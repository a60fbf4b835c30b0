WITH {current_bars}
SELECT contract_name, k AS contract, local_time, r AS gap
FROM (
    SELECT *, min(local_time) OVER (PARTITION BY contract_name, k) AS k_start FROM open_returns
)
WHERE local_time = k_start
