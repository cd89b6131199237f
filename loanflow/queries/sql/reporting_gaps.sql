SELECT
    cust,
    unit,
    (date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (lead(date) OVER life - INTERVAL 1 MONTH)::DATE AS gap_end,
    (datediff('month', date, lead(date) OVER life) - 1)::INT AS months,
    coalesce(bal, 0) AS bal_before,
    coalesce(lead(bal) OVER life, 0) AS bal_after
FROM {dated_snapshots}
WINDOW life AS (PARTITION BY cust, unit ORDER BY date)
QUALIFY months > 0
