WITH {current_bars}
SELECT contract_name, min(local_time) AS first_time, max(local_time) AS last_time, count(*) AS bars FROM current_bars GROUP BY ALL
