WITH lined_up AS (
    SELECT
        year, ccy, cust, unit, gca,
        sum(gca) OVER (PARTITION BY year, ccy ORDER BY cust, unit) AS running_gca,
        sum(gca) OVER (PARTITION BY year, ccy) AS whole
    FROM {accepted_snapshots}
    WHERE mth = 12 AND gca > 0
)
SELECT
    * EXCLUDE (whole),
    len([
        k FOR k IN generate_series(1, 100)
        IF (2 * k - 1) * whole > 200 * (running_gca - gca) AND (2 * k - 1) * whole <= 200 * running_gca
    ])::INT AS hits
FROM lined_up
WHERE hits > 0
