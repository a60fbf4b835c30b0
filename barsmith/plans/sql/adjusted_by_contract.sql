WITH {current_bars} SELECT contract_name, local_time, contract, unadj, adj FROM adjusted WHERE year(local_time) = 2023
