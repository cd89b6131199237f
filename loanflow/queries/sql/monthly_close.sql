-- The ledger, less what rests on a loan type that only a later month reveals. Until the type is
-- known, flows, remeasurements and transfers that include flows cannot be determined.
WITH typed AS (
    SELECT cust || '_' || coalesce(unit::VARCHAR, 'NA') AS cust, min(date) AS typed_from
    FROM {dated_snapshots}
    WHERE type IS NOT NULL
    GROUP BY ALL
)
SELECT e.*
FROM {movement_ledger} e
JOIN {migration_timing} t ON t.account = e.cust AND t.date = e.date
LEFT JOIN typed ON typed.cust = e.cust
WHERE e.date >= typed_from
    OR m_type IN ('op', 'cl', 'm.oth', 'm.wof', 'm.prm')
    OR m_type LIKE 'tfr%' AND pre_post = 'post'
