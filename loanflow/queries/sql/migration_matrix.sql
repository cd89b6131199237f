SELECT
    date, ccy, ctgy_op, ctgy_cl,
    count(*) AS accounts,
    count(*) FILTER (gca_cl = 0) AS exits,
    sum(m.gca_op) AS gca_op,
    sum(coalesce(gca_m_tfr_i, 0)) AS gca_transferred,
    sum(coalesce(ecl_m_tfr_i, 0)) AS ecl_transferred,
    count(*) / sum(count(*)) OVER (PARTITION BY date, ccy, ctgy_op) AS share
FROM {account_movements} m
WHERE m.gca_op > 0
GROUP BY date, ccy, ctgy_op, ctgy_cl
