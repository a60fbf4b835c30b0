WITH {current_bars}
SELECT DISTINCT contract_name, (SELECT min(local_time::DATE) FROM current_bars) AS first_date,
       (SELECT max(local_time::DATE) FROM current_bars) AS last_date FROM current_bars
