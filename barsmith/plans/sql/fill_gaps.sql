WITH {current_bars}, fwd AS (
    SELECT contract_name, local_time, last_value(close_price IGNORE NULLS) OVER (PARTITION BY contract_name ORDER BY local_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM current_bars)
SELECT contract_name, local_time, first_value(c IGNORE NULLS) OVER (PARTITION BY contract_name ORDER BY local_time
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS close_price FROM fwd
