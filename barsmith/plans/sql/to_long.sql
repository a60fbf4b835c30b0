WITH {current_bars}
SELECT contract_name, local_time, 'open' AS field, open_price AS value FROM current_bars
UNION ALL SELECT contract_name, local_time, 'high', high_price FROM current_bars
UNION ALL SELECT contract_name, local_time, 'low', low_price FROM current_bars
UNION ALL SELECT contract_name, local_time, 'close', close_price FROM current_bars
