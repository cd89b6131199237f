WITH monthly AS (
    SELECT s.* EXCLUDE (date) REPLACE (wof_month AS wof)
    FROM {dated_snapshots} s
    JOIN {monthly_write_offs} w
        ON w.cust = s.cust AND w.unit IS NOT DISTINCT FROM s.unit AND w.date = s.date
),
loan_snapshots AS (SELECT *, NULL AS loaded_at FROM monthly),
movements AS (
    SELECT * FROM {booked_entries} WHERE m_type NOT IN ('op', 'cl') AND ctgy_op IS NOT NULL
),
posted AS (
    SELECT *, if(bal_type = 'gca', 'loans', 'allowance') AS gl_account, tran_ccy AS amount
    FROM movements
    UNION ALL
    SELECT
        *,
        CASE
            WHEN bal_type = 'ecl' THEN 'impairment_charge'
            WHEN m_type = 'm.oth' THEN 'interest_adjustment'
            ELSE 'settlement'
        END,
        -tran_ccy
    FROM movements
    WHERE m_type <> 'm.wof' AND m_type NOT LIKE 'tfr.%'
)
SELECT
    unit, ccy, date, gl_account, ctgy,
    sum(greatest(amount, 0)) AS debit, sum(greatest(-amount, 0)) AS credit, count(*) AS postings
FROM posted
GROUP BY ALL
