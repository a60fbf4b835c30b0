WITH {current_bars} SELECT contract_name, local_time, local_time AS anchor_time FROM current_bars
WHERE timezone('America/New_York', timezone('America/New_York', local_time)) = local_time
