WITH arrivals AS (
    SELECT
        unit,
        loaded_at,
        CASE
            WHEN year BETWEEN 2000 AND 2099 AND mth BETWEEN 1 AND 12
            THEN make_date(year, mth, 10) + INTERVAL 1 MONTH
        END AS deadline,
        loaded_at > lag(loaded_at) OVER (PARTITION BY unit ORDER BY loaded_at) + INTERVAL 24 HOUR
            AS after_pause
    FROM loan_snapshots
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY unit ORDER BY loaded_at) AS delivery
    FROM arrivals
)
SELECT
    unit,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded,
    count(*) AS total_rows,
    count(*) FILTER (deadline IS NULL) AS undated_rows,
    count(*) FILTER (loaded_at >= deadline) AS late_rows
FROM numbered
GROUP BY unit, delivery
