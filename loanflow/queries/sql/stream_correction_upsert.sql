SELECT
    cust, year, mth, unit, ccy, type, stage, poci, gca, bal, ecl, wof, pryr, prlt,
    correction_id, issued_at, change_kind,
    count(DISTINCT correction_id) OVER (PARTITION BY cust, unit, year, mth) AS versions
FROM snapshot_corrections
WHERE change_kind IN ('upsert', 'delete') AND cust IS NOT NULL AND unit IS NOT NULL
    AND year BETWEEN 2000 AND 2099 AND mth BETWEEN 1 AND 12
QUALIFY row_number() OVER (
    PARTITION BY cust, unit, year, mth ORDER BY issued_at DESC, correction_id DESC
) = 1
