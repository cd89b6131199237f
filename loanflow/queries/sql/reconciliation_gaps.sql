SELECT
    account, date, ccy, gca_ch, ecl_ch,
    CASE
        WHEN gca_ch = 0 THEN NULL
        WHEN gca_ch = -wof_cl THEN 'write_off_on_unchanged_balance'
        WHEN type IS NULL OR type NOT IN ('term', 'rvlv') THEN 'unknown_type'
    END AS gca_cause,
    CASE
        WHEN ecl_ch = 0 THEN NULL
        WHEN [bal_op, ecl_op, bal_cl, ecl_cl] = [0, 0, 0, 0] THEN 'movement_on_empty_account'
        WHEN type IS NULL THEN 'unknown_type'
    END AS ecl_cause
FROM {account_movements}
WHERE gca_ch <> 0 OR ecl_ch <> 0
