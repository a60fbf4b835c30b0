WITH {current_bars}
SELECT contract_name, local_time, contract, rank::INTEGER AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_name, contract ORDER BY local_time) AS rank
    FROM current_bars WHERE contract IS NOT NULL) WHERE rank <= 2
