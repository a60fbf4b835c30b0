SELECT DISTINCT zone, date FROM market_days WHERE isodow(date) <= 5
EXCEPT SELECT zone, date FROM market_days WHERE market_day = 'open'
