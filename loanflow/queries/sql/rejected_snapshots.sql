SELECT *, count(*) AS copies
FROM (
    SELECT * EXCLUDE (loaded_at), if(cust IS NULL, 'no_account', 'bad_month') AS reason
    FROM loan_snapshots
    WHERE cust IS NULL OR NOT coalesce(year BETWEEN 2000 AND 2099 AND mth BETWEEN 1 AND 12, false)
    UNION ALL
    SELECT p.* EXCLUDE (placed_unit), 'conflict'
    FROM {placed_snapshots} p
    ANTI JOIN {accepted_snapshots} a
        ON a.cust = p.cust AND a.unit IS NOT DISTINCT FROM p.placed_unit
        AND a.year = p.year AND a.mth = p.mth
)
GROUP BY ALL
