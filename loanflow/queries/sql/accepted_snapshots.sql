SELECT *
FROM (
    SELECT DISTINCT
        cust, year, mth, placed_unit AS unit, ccy, type, stage, poci,
        gca, bal, ecl, wof, pryr, prlt
    FROM {placed_snapshots}
)
QUALIFY count(*) OVER (PARTITION BY cust, unit, year, mth) = 1
