SELECT
    account,
    date,
    lag(date) OVER reported AS previous_date,
    lag(ctgy_cl) OVER reported AS ctgy_from,
    ctgy_cl AS ctgy_to,
    gca_cl AS gca,
    ecl_cl AS ecl
FROM {account_balances}
WHERE observed
WINDOW reported AS (PARTITION BY account ORDER BY date)
QUALIFY ctgy_from <> ctgy_to
