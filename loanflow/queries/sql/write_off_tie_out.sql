WITH booked AS (SELECT * FROM {monthly_write_offs} WHERE wof_month <> 0),
approved AS (
    SELECT
        cust, unit, date_trunc('month', approved_at)::DATE AS date,
        sum(amount) AS amount, count(*) AS given
    FROM (SELECT DISTINCT ON (approval_id) * FROM write_off_approvals)
    WHERE cust IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(b.cust, a.cust) AS cust,
    coalesce(b.unit, a.unit) AS unit,
    coalesce(b.date, a.date) AS date,
    coalesce(wof_month, 0) AS booked,
    coalesce(amount, 0) AS approved,
    coalesce(given, 0) AS approvals,
    CASE
        WHEN a.cust IS NULL THEN 'not_approved'
        WHEN b.cust IS NULL THEN 'not_booked'
        WHEN wof_month = amount THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM booked b
FULL JOIN approved a ON a.cust = b.cust AND a.unit IS NOT DISTINCT FROM b.unit AND a.date = b.date
