WITH {current_bars} SELECT contract_name, local_time, r AS rtn FROM returns
