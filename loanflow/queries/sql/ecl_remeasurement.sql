SELECT account, date, ecl_m_rem_mig, ecl_m_rem
FROM {account_movements}
