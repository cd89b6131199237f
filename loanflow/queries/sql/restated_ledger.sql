-- The ledger of the corrected snapshots.
WITH corrected AS {corrected_snapshots}
SELECT *
FROM (
    -- Corrected rows are final, so a null unit is spelled out to keep it from being filled.
    WITH loan_snapshots AS (
        SELECT * REPLACE (coalesce(unit::VARCHAR, 'NA') AS unit), NULL AS loaded_at FROM corrected
    )
    SELECT * FROM {movement_ledger}
)
