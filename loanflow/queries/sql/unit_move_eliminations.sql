WITH RECURSIVE book AS MATERIALIZED {accepted_snapshots},
used AS MATERIALIZED (SELECT * FROM {unit_moves} QUALIFY count(*) OVER (PARTITION BY cust, date) = 1),
members AS (
    SELECT cust, from_unit AS unit, from_unit AS first_unit
    FROM used
    WHERE NOT EXISTS (FROM used earlier WHERE earlier.cust = used.cust AND earlier.to_unit = used.from_unit)
    UNION ALL
    SELECT used.cust, to_unit, first_unit
    FROM members JOIN used ON used.cust = members.cust AND used.from_unit = members.unit
),
views AS (
    SELECT *, false AS merged FROM {booked_entries}
    UNION ALL
    SELECT *, true FROM (
        WITH loan_snapshots AS (
            SELECT book.* REPLACE (coalesce(first_unit, book.unit) AS unit), NULL AS loaded_at
            FROM book LEFT JOIN members ON members.cust = book.cust AND members.unit = book.unit
        )
        SELECT * FROM {booked_entries}
    )
)
SELECT
    members.cust, first_unit, date, ccy, bal_type, m_type, ctgy,
    sum(if(merged, 0, tran_ccy))::DECIMAL(24, 4) AS booked,
    sum(if(merged, tran_ccy, 0))::DECIMAL(24, 4) AS group_amount,
    sum(if(merged, tran_ccy, -tran_ccy))::DECIMAL(24, 4) AS elimination
FROM views JOIN members ON views.cust = members.cust || '_' || members.unit
GROUP BY ALL
HAVING elimination <> 0
