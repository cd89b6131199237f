WITH months AS (
    SELECT
        p.*,
        count(*) OVER next_year AS months_ahead,
        coalesce(sum(wof_month) OVER next_year, 0) AS loss
    FROM {account_balances} p
    LEFT JOIN {monthly_write_offs} w
        ON w.cust = p.cust AND w.unit IS NOT DISTINCT FROM p.unit AND w.date = p.date
    WINDOW next_year AS (PARTITION BY account ORDER BY p.date ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
)
SELECT
    date, ccy, ctgy_cl,
    count(*) AS accounts,
    count(*) FILTER (loss > 0) AS accounts_with_loss,
    -sum(ecl_cl) AS allowance,
    sum(loss) AS written_off,
    CASE WHEN allowance > 0 THEN written_off::DOUBLE / allowance::DOUBLE END AS used_share
FROM months
WHERE bal_cl > 0 AND months_ahead = 12
GROUP BY date, ccy, ctgy_cl
