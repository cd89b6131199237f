WITH old_ledger AS {movement_ledger},
new_ledger AS {restated_ledger}
SELECT
    cust, date, bal_type, m_type, ctgy,
    coalesce(old_ledger.tran_ccy, 0) AS old_amount,
    coalesce(new_ledger.tran_ccy, 0) AS new_amount,
    (new_amount - old_amount)::DECIMAL(24, 4) AS adjustment
FROM old_ledger FULL JOIN new_ledger USING (cust, date, bal_type, m_type, ctgy)
WHERE old_amount <> new_amount
