SELECT account, date, gca_m_tfr_o, gca_m_tfr_i
FROM {account_movements}
