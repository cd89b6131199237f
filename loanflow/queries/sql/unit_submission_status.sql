WITH months AS (
    SELECT
        unit,
        date,
        count(*) FILTER (observed) AS accounts,
        count(*) FILTER (bal_op <> 0) AS expected,
        count(*) FILTER (bal_op <> 0 AND NOT observed) AS vanished
    FROM {account_balances}
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN accounts = 0 AND expected <> 0 THEN 'missing'
        WHEN 10 * vanished > expected THEN 'thin'
        ELSE 'ok'
    END AS status
FROM months
QUALIFY sum(accounts) OVER (PARTITION BY unit ORDER BY date) > 0
