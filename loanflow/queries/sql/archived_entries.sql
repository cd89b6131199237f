-- The archived ledger, dated by month, with 0 for a null amount.
SELECT cust, date_trunc('month', date)::DATE AS date, bal_type, m_type, ctgy, tran_ccy,
    coalesce(tran_ccy, 0) AS amount
FROM ledger_archive
