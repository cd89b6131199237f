SELECT account, date, incr_decr, ctgy_dir, pre_post, pre_stage
FROM {account_movements}
