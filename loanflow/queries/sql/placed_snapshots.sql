-- Raw rows with an account and a valid month, each with the unit it counts under.
SELECT
    * EXCLUDE (loaded_at),
    coalesce(
        unit,
        first_value(unit) OVER (PARTITION BY cust ORDER BY unit IS NULL, year, mth, unit)
    ) AS placed_unit
FROM loan_snapshots
WHERE cust IS NOT NULL AND year BETWEEN 2000 AND 2099 AND mth BETWEEN 1 AND 12
