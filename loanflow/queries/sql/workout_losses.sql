WITH monthly AS (
    SELECT s.* EXCLUDE (date) REPLACE (wof_month AS wof)
    FROM {dated_snapshots} s
    JOIN {monthly_write_offs} w
        ON w.cust = s.cust AND w.unit IS NOT DISTINCT FROM s.unit AND w.date = s.date
),
months AS (
    WITH loan_snapshots AS (SELECT *, NULL AS loaded_at FROM monthly)
    SELECT
        *,
        row_number() OVER life
            - row_number() OVER (PARTITION BY account, ctgy_cl IN (3, 5) ORDER BY date) AS spell,
        CASE
            WHEN lead(bal_cl) OVER life > 0 THEN 'cured'
            WHEN date = max(date) OVER () AND bal_cl > 0 THEN 'open'
            ELSE 'closed'
        END AS outlook
    FROM {account_balances}
    WHERE observed
    WINDOW life AS (PARTITION BY account ORDER BY date)
)
SELECT
    account,
    min(date) AS start_date,
    max(date) AS end_date,
    first(type ORDER BY date) AS type,
    first(ccy ORDER BY date) AS ccy,
    first(bal_cl + wof_cl ORDER BY date)::DECIMAL(20, 2) AS exposure,
    sum(wof_cl) AS written_off,
    least(greatest(written_off / exposure, 0), 1)::DOUBLE AS loss_rate,
    last(outlook ORDER BY date) AS outcome
FROM months
WHERE ctgy_cl IN (3, 5)
GROUP BY account, spell
HAVING exposure > 0
