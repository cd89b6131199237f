WITH months AS (
    SELECT
        *,
        gca <> 0 OR bal <> 0 AS active,
        lag(gca <> 0 OR bal <> 0) OVER life AS was_active,
        count(*) FILTER (gca <> 0 OR bal <> 0) OVER life AS active_months
    FROM {dense_panel}
    WINDOW life AS (PARTITION BY account ORDER BY date)
)
SELECT
    unit,
    date,
    count(*) FILTER (was_active) AS opening,
    count(*) FILTER (active AND NOT was_active AND active_months = 1) AS first_time,
    count(*) FILTER (active AND NOT was_active AND active_months > 1) AS returned,
    count(*) FILTER (was_active AND NOT active AND NOT observed) AS unreported,
    count(*) FILTER (was_active AND NOT active AND observed AND wof <> 0) AS written_off,
    count(*) FILTER (was_active AND NOT active AND observed AND wof = 0) AS repaid,
    count(*) FILTER (active) AS closing
FROM months
WHERE was_active IS NOT NULL
GROUP BY ALL
