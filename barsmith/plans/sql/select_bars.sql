WITH {current_bars} SELECT contract_name, local_time, close_price FROM current_bars WHERE market_hour = 'open'
