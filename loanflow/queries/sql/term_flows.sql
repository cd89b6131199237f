SELECT account, date, gca_m_dd_t, gca_m_rd_t_f, gca_m_rd_t
FROM {account_movements}
