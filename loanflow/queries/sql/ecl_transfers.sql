SELECT account, date, ecl_m_tfr_o, ecl_m_tfr_i
FROM {account_movements}
