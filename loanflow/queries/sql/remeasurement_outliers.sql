-- Rates are held in millionths, so that rounding and medians are exact.
WITH rates AS (
    SELECT
        account AS cust, date, ctgy_cl, ecl_m_rem,
        (bal_op::DECIMAL(24, 2) * 100)::HUGEINT AS cents,
        sign(ecl_m_rem) * (((abs(ecl_m_rem) * 200000000)::HUGEINT + cents) // (2 * cents)) AS micro
    FROM {account_movements}
    WHERE ctgy_dir = 'U' AND bal_op > 0 AND ecl_m_rem IS NOT NULL
),
centres AS (
    SELECT date, ctgy_cl, count(*) AS peers, list_sort(list(micro))[(count(*) + 1) // 2] AS centre
    FROM rates
    GROUP BY ALL
),
widths AS (
    SELECT date, ctgy_cl, list_sort(list(abs(micro - centre)))[(count(*) + 1) // 2] AS width
    FROM rates JOIN centres USING (date, ctgy_cl)
    GROUP BY ALL
)
SELECT
    cust, date, ctgy_cl, ecl_m_rem,
    (micro::DECIMAL(30) * 0.000001)::DECIMAL(30, 6) AS rate,
    (centre::DECIMAL(30) * 0.000001)::DECIMAL(30, 6) AS median_rate,
    (width::DECIMAL(30) * 0.000001)::DECIMAL(30, 6) AS spread,
    peers
FROM rates JOIN centres USING (date, ctgy_cl) JOIN widths USING (date, ctgy_cl)
WHERE peers >= 20 AND width > 0 AND abs(micro - centre) > 10 * width
