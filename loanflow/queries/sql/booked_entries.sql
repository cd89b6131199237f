-- The ledger with each entry's unit and currency.
WITH measures AS (
    SELECT
        date, account, unit, ccy, ctgy_op, ctgy_cl, pre_post,
        COLUMNS('^(gca|ecl)_(op|cl|m_.*)$')::DECIMAL(24, 4)
    FROM {account_movements}
)
SELECT
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    account AS cust,
    ctgy_op,
    ctgy_cl,
    CASE
        WHEN measure[5:] IN ('op', 'm_tfr_o') THEN ctgy_op
        WHEN measure[5:9] IN ('m_dd_', 'm_rd_') AND pre_post = 'pre' THEN ctgy_op
        ELSE ctgy_cl
    END AS ctgy,
    measure[:3] AS bal_type,
    if(contains(measure, 'tfr'), 'tfr.' || ctgy_op || '.' || ctgy_cl, replace(measure[5:], '_', '.'))
        AS m_type,
    tran_ccy,
    unit,
    ccy
FROM (UNPIVOT measures ON COLUMNS('^(gca|ecl)_') INTO NAME measure VALUE tran_ccy)
WHERE tran_ccy <> 0
