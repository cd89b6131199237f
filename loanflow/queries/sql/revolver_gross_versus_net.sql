SELECT
    year(date)::INT AS year, unit, ccy,
    sum(greatest(net, 0)) AS gross_drawn,
    sum(least(net, 0)) AS gross_repaid,
    sum(gca_m_dd_r) AS booked_drawn,
    sum(gca_m_rd_r) AS booked_repaid
FROM {account_movements}
WHERE type = 'rvlv' AND ctgy_op IS NOT NULL
GROUP BY ALL
