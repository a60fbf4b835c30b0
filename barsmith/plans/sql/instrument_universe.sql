WITH universe AS (
    WITH counts AS (SELECT lower(trim(zone)) AS kz, count(*) AS n FROM instruments GROUP BY ALL),
    zc AS (SELECT z.zone, coalesce(c.n, 1) AS n FROM zones z LEFT JOIN counts c ON lower(trim(z.zone)) = c.kz)
    SELECT zone, zone || i AS contract_name FROM zc, range(1, n + 1) r(i)
) SELECT zone, contract_name FROM universe
