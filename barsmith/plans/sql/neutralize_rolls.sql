WITH {current_bars} SELECT contract_name, local_time, k AS contract, r_adj AS rtn FROM open_returns
