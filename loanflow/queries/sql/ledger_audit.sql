WITH entries AS (SELECT * REPLACE (date_trunc('month', date)::DATE AS date) FROM ledger_archive),
found AS (
    SELECT 'continuity' AS check_name, cust, date FROM {continuity_breaks}
    UNION ALL
    SELECT 'category_proof', cust, date FROM {category_proof_breaks}
    UNION ALL
    SELECT 'transfer_legs', cust, date FROM {transfer_leg_breaks}
    UNION ALL
    SELECT 'duplicate', cust, date FROM entries
    GROUP BY cust, date, bal_type, m_type, ctgy HAVING count(*) > 1
    UNION ALL
    SELECT 'amount', cust, date FROM entries WHERE coalesce(tran_ccy, 0) = 0
    UNION ALL
    SELECT 'booking', cust, date FROM entries
    WHERE ctgy IS NULL OR NOT list_contains(
        CASE
            WHEN m_type = 'op' THEN [ctgy_op]
            WHEN regexp_matches(m_type, '^(m\.dd|m\.rd|tfr)\.') THEN [ctgy_op, ctgy_cl]
            ELSE [ctgy_cl]
        END,
        ctgy
    )
),
months AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM entries
),
sheet AS (
    SELECT
        date,
        unnest(['continuity', 'category_proof', 'transfer_legs', 'duplicate', 'amount', 'booking'])
            AS check_name
    FROM months
)
SELECT
    date, check_name,
    count(cust) AS findings, count(DISTINCT cust) AS accounts, count(cust) = 0 AS passed
FROM sheet LEFT JOIN found USING (date, check_name)
GROUP BY date, check_name
