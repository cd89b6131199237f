WITH RECURSIVE links AS (
    SELECT unnest([borrower_id, guarantor_id]) AS party, unnest([guarantor_id, borrower_id]) AS other
    FROM loan_accounts
    WHERE borrower_id IS NOT NULL AND guarantor_id IS NOT NULL
),
reach AS (
    SELECT party AS origin, party FROM links GROUP BY party HAVING party <= min(other)
    UNION
    SELECT origin, other FROM reach JOIN links USING (party) WHERE other > origin
),
latest AS (
    SELECT cust, coalesce(bool_or(stage = 3), false) AS in_stage_3
    FROM (SELECT * FROM {dated_snapshots} QUALIFY date = max(date) OVER ())
    GROUP BY cust
),
loans AS (
    SELECT cust, borrower_id, coalesce(min(origin), borrower_id) AS group_id
    FROM loan_accounts LEFT JOIN reach ON party = borrower_id
    WHERE borrower_id IS NOT NULL
    GROUP BY cust, borrower_id
)
SELECT
    loans.*,
    count(*) OVER peers AS group_loans,
    coalesce(in_stage_3, false) AS impaired,
    coalesce(NOT in_stage_3 AND bool_or(in_stage_3) OVER peers, false) AS needs_review
FROM loans LEFT JOIN latest USING (cust)
WINDOW peers AS (PARTITION BY group_id)
