-- Accepted snapshots with the first day of their month.
SELECT *, make_date(year, mth, 1) AS date
FROM {accepted_snapshots}
