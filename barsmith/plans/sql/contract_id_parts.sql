SELECT DISTINCT contract,
       regexp_extract(contract, '^(.*)_[^_]*$', 1) AS series,
       TRY_CAST(regexp_extract(contract, '_([^_]*)$', 1) AS INTEGER) AS number,
       regexp_replace(regexp_extract(contract, '^(.*)_[^_]*$', 1), '[0-9]', '', 'g') AS zone
FROM bar_feed WHERE contract IS NOT NULL
