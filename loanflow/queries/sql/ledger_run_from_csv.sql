WITH copied AS (
    WITH loan_snapshots AS (SELECT * EXCLUDE (file_name), NULL AS loaded_at FROM {snapshot_csv_load})
    SELECT * FROM {replicated_book}
),
loan_snapshots AS (SELECT * EXCLUDE (copy_no), NULL AS loaded_at FROM copied)
SELECT * FROM {movement_ledger}
