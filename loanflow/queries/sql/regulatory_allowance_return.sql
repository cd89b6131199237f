WITH months AS (
    SELECT date, min(date) OVER (PARTITION BY year(date)) AS year_start
    FROM {reporting_calendar}
    WHERE NOT is_base
)
SELECT
    m.date,
    lower(trim(e.ccy, ' ')) AS ccy,
    ['stage_1', 'stage_2', 'stage_3', 'poci', 'poci'][ctgy] AS stage,
    if(
        lower(trim(a.sector, ' '))
            IN ('household', 'small_business', 'corporate', 'financial', 'government'),
        lower(trim(a.sector, ' ')),
        'unclassified'
    ) AS sector,
    sum(if(m_type = 'op' AND e.date = year_start, tran_ccy, 0)) AS opening,
    sum(if(m_type LIKE 'm.dd%', tran_ccy, 0)) AS origination,
    sum(if(m_type = 'm.rd.t.f', tran_ccy, 0)) AS derecognition,
    sum(if(m_type IN ('m.rd.r', 'm.rd.t'), tran_ccy, 0)) AS repayments,
    sum(if(m_type LIKE 'tfr%', tran_ccy, 0)) AS stage_transfers,
    sum(if(m_type LIKE 'm.rem%', tran_ccy, 0)) AS credit_risk_changes,
    sum(if(m_type = 'm.prm', tran_ccy, 0)) AS methodology,
    sum(if(m_type = 'm.wof', tran_ccy, 0)) AS write_offs,
    sum(if(m_type = 'cl', tran_ccy, -tran_ccy)) AS other_adjustments,
    sum(if(m_type = 'op' AND e.date > year_start, tran_ccy, 0))
        - sum(if(m_type = 'cl' AND e.date < m.date, tran_ccy, 0)) AS redenomination,
    sum(if(m_type = 'cl' AND e.date = m.date, tran_ccy, 0)) AS closing
FROM {booked_entries} e
JOIN months m ON e.date BETWEEN m.year_start AND m.date
LEFT JOIN loan_accounts a ON a.cust = split_part(e.cust, '_', 1)::BIGINT
WHERE bal_type = 'ecl'
GROUP BY ALL
