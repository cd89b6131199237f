SELECT ccy, date, bal_type, ctgy, m_type, sum(tran_ccy) AS amount, count(*) AS entries
FROM {booked_entries}
GROUP BY ALL
