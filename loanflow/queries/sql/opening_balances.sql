SELECT
    account, date, gca_op, bal_op, ecl_op, ctgy_op, gca_cl, bal_cl, ecl_cl, wof_cl, ctgy_cl, bal_pr
FROM {account_balances}
