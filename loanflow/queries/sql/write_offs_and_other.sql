SELECT account, date, gca_m_oth, gca_m_wof, ecl_m_wof
FROM {account_movements}
