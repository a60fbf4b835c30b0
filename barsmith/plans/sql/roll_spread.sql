WITH {current_bars} SELECT contract_name, local_time, adj - unadj AS spread FROM adjusted
