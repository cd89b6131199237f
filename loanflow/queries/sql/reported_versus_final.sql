WITH punctual AS (
    SELECT * FROM loan_snapshots WHERE loaded_at < TRY(make_date(year, mth, 10) + INTERVAL 1 MONTH)
),
reported AS (
    WITH loan_snapshots AS (SELECT * FROM punctual)
    SELECT * FROM {dated_snapshots}
)
SELECT
    date, unit, ccy,
    count(*) FILTER (book = 'reported') AS reported_accounts,
    count(*) FILTER (book = 'final') AS final_accounts,
    coalesce(sum(gca) FILTER (book = 'reported'), 0) AS reported_gca,
    coalesce(sum(gca) FILTER (book = 'final'), 0) AS final_gca,
    coalesce(sum(ecl) FILTER (book = 'reported'), 0) AS reported_ecl,
    coalesce(sum(ecl) FILTER (book = 'final'), 0) AS final_ecl
FROM (SELECT *, 'reported' AS book FROM reported UNION ALL SELECT *, 'final' FROM {dated_snapshots})
GROUP BY ALL
