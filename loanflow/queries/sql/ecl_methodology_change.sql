SELECT account, date, ctgy_cl, ecl_m_prm
FROM {account_movements}
