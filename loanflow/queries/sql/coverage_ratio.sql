SELECT account, date, cover_op, cover_cl, cover
FROM {account_movements}
