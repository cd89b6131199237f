-- The findings and control totals of the archived ledger, by month.
WITH found AS (
    SELECT
        date,
        (sum(findings) FILTER (check_name <> 'category_proof'))::BIGINT AS blocking,
        (sum(findings) FILTER (check_name = 'category_proof'))::BIGINT AS warnings
    FROM {ledger_audit}
    GROUP BY date
)
SELECT
    date, blocking, warnings,
    count(cust) AS entries,
    coalesce(sum(abs(amount)) FILTER (bal_type = 'gca'), 0) AS gca_control,
    coalesce(sum(abs(amount)) FILTER (bal_type = 'ecl'), 0) AS ecl_control
FROM found LEFT JOIN {archived_entries} USING (date)
GROUP BY date, blocking, warnings
