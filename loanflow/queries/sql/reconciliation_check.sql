SELECT account, date, gca_ch, ecl_ch, gca_ch = 0 AND ecl_ch = 0 AS reconciled
FROM {account_movements}
