WITH monthly AS (
    SELECT
        unit, ccy, date, sum(ecl_op) - sum(ecl_cl) + sum(wof_cl) AS charge, sum(gca_cl) AS gca
    FROM {account_balances}
    WHERE ctgy_op IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (count(*) OVER past_year)::INT AS months,
    sum(charge) OVER past_year AS charge_12m,
    CASE
        WHEN months = 12 AND sum(gca) OVER past_year > 0
        THEN charge_12m::DOUBLE / avg(gca) OVER past_year
    END AS cost_of_risk
FROM monthly
WINDOW past_year AS (PARTITION BY unit, ccy ORDER BY date RANGE INTERVAL 11 MONTH PRECEDING)
