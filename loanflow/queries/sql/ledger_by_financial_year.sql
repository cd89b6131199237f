WITH validated AS MATERIALIZED {accepted_snapshots}
SELECT entries.*
FROM (SELECT DISTINCT year AS run_year FROM validated),
LATERAL (
    WITH loan_snapshots AS (
        SELECT *, NULL AS loaded_at
        FROM validated
        WHERE year = run_year OR year = run_year - 1 AND mth = 12
    )
    SELECT * FROM {movement_ledger} WHERE year = run_year
) entries
