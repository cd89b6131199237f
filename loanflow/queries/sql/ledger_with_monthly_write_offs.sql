WITH monthly AS (
    SELECT s.* EXCLUDE (date) REPLACE (wof_month AS wof)
    FROM {dated_snapshots} s
    JOIN {monthly_write_offs} w
        ON w.cust = s.cust AND w.unit IS NOT DISTINCT FROM s.unit AND w.date = s.date
),
loan_snapshots AS (SELECT *, NULL AS loaded_at FROM monthly)
SELECT * FROM {movement_ledger}
