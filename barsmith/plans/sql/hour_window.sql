WITH {current_bars}
SELECT 'half_open' AS bounds, contract_name, local_time FROM current_bars WHERE hour(local_time) >= 9 AND hour(local_time) < 12
UNION ALL SELECT 'closed', contract_name, local_time FROM current_bars WHERE hour(local_time) BETWEEN 9 AND 12
UNION ALL SELECT 'endpoints', contract_name, local_time FROM current_bars WHERE hour(local_time) IN (9, 12)
