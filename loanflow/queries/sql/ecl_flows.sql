SELECT account, date, ecl_m_dd_r, ecl_m_dd_t, ecl_m_rd_t_f, ecl_m_rd_t, ecl_m_rd_r
FROM {account_movements}
