WITH book AS (
    SELECT
        *,
        date = min(date) OVER (PARTITION BY cust, unit) AS is_first,
        date = max(date) OVER (PARTITION BY cust, unit) AS is_last
    FROM {dated_snapshots}
)
SELECT
    a.cust, a.unit AS from_unit, b.unit AS to_unit, b.date,
    coalesce(a.gca, 0) AS gca_out, coalesce(a.ecl, 0) AS ecl_out,
    coalesce(b.gca, 0) AS gca_in, coalesce(b.ecl, 0) AS ecl_in
FROM book a JOIN book b ON a.cust = b.cust AND b.date = a.date + INTERVAL 1 MONTH
WHERE a.is_last AND b.is_first
