SELECT account, date, gca_m_dd_r, gca_m_rd_r
FROM {account_movements}
