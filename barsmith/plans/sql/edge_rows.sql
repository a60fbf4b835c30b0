WITH {current_bars}, g AS (
    SELECT contract_name, min(local_time) AS f, max(local_time) AS l FROM current_bars WHERE market_hour = 'open'
    GROUP BY contract_name, local_time::DATE)
SELECT 'first' AS which, contract_name, f AS local_time FROM g UNION ALL SELECT 'last', contract_name, l FROM g
