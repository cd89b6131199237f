SELECT account, date, own_ctgy, ctgy_cl
FROM {account_balances}
