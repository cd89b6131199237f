WITH months AS (
    SELECT
        *,
        max(date) OVER () AS panel_end,
        coalesce(
            max(date) FILTER (ctgy_cl NOT IN (3, 5)) OVER (
                PARTITION BY account ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ),
            min(date) OVER () - INTERVAL 1 MONTH
        ) AS last_performing,
        min(date) FILTER (ctgy_cl IN (3, 5)) OVER (
            PARTITION BY account ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS relapse_date
    FROM {opening_balances}
)
SELECT
    account,
    date AS cure_date,
    (datediff('month', last_performing, date) - 1)::INT AS months_impaired,
    relapse_date,
    CASE
        WHEN relapse_date <= date + INTERVAL 12 MONTH THEN 'relapsed'
        WHEN panel_end >= date + INTERVAL 12 MONTH THEN 'held'
        ELSE 'too_recent'
    END AS outcome
FROM months
WHERE ctgy_op IN (3, 5) AND ctgy_cl NOT IN (3, 5) AND bal_cl > 0
