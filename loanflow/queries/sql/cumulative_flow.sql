SELECT account, date, wof_to_date, bal_y, bal_y_dd, bal_y_rd
FROM {account_movements}
