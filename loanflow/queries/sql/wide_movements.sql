SELECT
    date, account AS cust, year, mth, ccy, type, stage, poci,
    gca_cl, bal_cl, ecl_cl, wof_cl, pryr, prlt, ctgy_cl, gca_op, bal_op, bal_pr, ecl_op, ctgy_op,
    bal_y, bal_y_dd, bal_y_rd, cover_cl, cover_op, cover, incr_decr, ctgy_dir, pre_post, pre_stage,
    gca_m_dd_r, gca_m_dd_t, gca_m_rd_t_f, gca_m_rd_t, gca_m_rd_r,
    gca_m_oth, gca_m_wof, gca_m_tfr_o, gca_m_tfr_i,
    ecl_m_dd_r, ecl_m_dd_t, ecl_m_rd_t_f, ecl_m_rd_t, ecl_m_rd_r,
    ecl_m_wof, ecl_m_prm, ecl_m_rem_mig, ecl_m_rem, ecl_m_tfr_o, ecl_m_tfr_i,
    gca_ch, ecl_ch
FROM {account_movements}
