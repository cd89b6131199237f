WITH months AS (
    SELECT
        date,
        min(date) OVER () AS panel_start,
        min(date) FILTER (observed) OVER (PARTITION BY account) AS cohort,
        min(date) FILTER (ctgy_cl IN (3, 5)) OVER (PARTITION BY account) AS impaired_on
    FROM {account_balances}
)
SELECT
    cohort,
    datediff('month', cohort, date)::INT AS age_months,
    count(*) AS accounts,
    count(*) FILTER (impaired_on <= date) AS impaired,
    impaired / accounts AS impaired_share
FROM months
WHERE cohort > panel_start AND impaired_on IS DISTINCT FROM cohort AND date >= cohort
GROUP BY cohort, date
