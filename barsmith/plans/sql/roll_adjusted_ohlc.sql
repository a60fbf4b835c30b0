WITH {current_bars}
SELECT contract_name, local_time, 'open' AS field, open_price AS unadj, open_price + spread AS adj FROM wide
UNION ALL SELECT contract_name, local_time, 'high', high_price, high_price + spread FROM wide
UNION ALL SELECT contract_name, local_time, 'low', low_price, low_price + spread FROM wide
UNION ALL SELECT contract_name, local_time, 'close', close_price, close_price + spread FROM wide
