WITH {current_bars} SELECT contract_name, local_time, local_time AS anchor_time FROM current_bars
WHERE timezone('America/New_York', timezone('America/New_York', local_time)) = local_time AND hour(local_time) NOT IN (17, 18, 19, 20)
  AND local_time::DATE IN (SELECT date FROM market_days WHERE zone = 'NYC' AND market_day = 'open')
