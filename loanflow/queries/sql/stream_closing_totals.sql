SELECT
    make_date(year, mth, 1) AS date, unit, ccy, stage,
    count(*) AS snapshots,
    sum(coalesce(gca, 0)) AS gca,
    sum(coalesce(ecl, 0)) AS ecl,
    sum(coalesce(wof, 0)) AS wof
FROM (SELECT DISTINCT * EXCLUDE (placed_unit) FROM {placed_snapshots})
GROUP BY ALL
