SELECT
    date, ccy, grouping(unit, type, ctgy_cl)::INT AS total_level, unit, type, ctgy_cl,
    count(*) AS accounts,
    sum(gca_cl) AS gca,
    sum(ecl_cl) AS ecl,
    -sum(ecl_cl)::DOUBLE / nullif(sum(gca_cl), 0)::DOUBLE AS coverage
FROM {account_balances}
WHERE observed
GROUP BY date, ccy, CUBE (unit, type, ctgy_cl)
