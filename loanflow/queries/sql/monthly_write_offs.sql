SELECT
    cust,
    unit,
    date,
    coalesce(wof_basis = 'ytd', false) AS is_ytd,
    wof AS wof_reported,
    CASE
        WHEN wof IS NULL THEN 0
        WHEN is_ytd THEN wof::DECIMAL(20, 2) - coalesce(
            lag(wof IGNORE NULLS) OVER (PARTITION BY cust, unit, year ORDER BY mth), 0
        )
        ELSE wof
    END::DECIMAL(20, 2) AS wof_month
FROM {dated_snapshots} LEFT JOIN reporting_units USING (unit)
