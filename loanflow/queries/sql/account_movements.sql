-- Every account-month with all movements and their workings.
WITH workings AS (
    SELECT
        *,
        bal_cl::DECIMAL(20, 2) - bal_op + wof_cl AS net,
        (wof_to_date + bal_cl - bal_pr)::DECIMAL(20, 2) AS bal_y,
        if(bal_y > 0, bal_y, 0) AS bal_y_dd,
        if(bal_y < 0, bal_y, 0) AS bal_y_rd,
        -ecl_cl::DOUBLE / nullif(bal_cl, 0)::DOUBLE AS cover_cl,
        -ecl_op::DOUBLE / nullif(bal_op, 0)::DOUBLE AS cover_op,
        CASE sign(bal_cl::DECIMAL(20, 2) - bal_op) WHEN 1 THEN 'incr' WHEN -1 THEN 'decr' ELSE 'unch' END
            AS incr_decr,
        CASE sign(ctgy_cl - ctgy_op) WHEN 1 THEN 'D' WHEN -1 THEN 'I' ELSE 'U' END AS ctgy_dir,
        if(ctgy_dir || incr_decr IN ('Idecr', 'Dincr'), 'pre', 'post') AS pre_post,
        if(pre_post = 'pre', ctgy_op, ctgy_cl) AS pre_stage,
        (-100 * if(ecl_op = 0 AND bal_op = 0, ecl_cl, ecl_op)::DECIMAL(24, 2))::HUGEINT AS held_cents,
        (100 * if(ecl_op = 0 AND bal_op = 0, bal_cl, bal_op)::DECIMAL(24, 2))::HUGEINT AS owed_cents
    FROM {account_balances}
),
-- Decimal division is inexact here, so halves go to even by integer quotient and remainder.
quotients AS (
    SELECT
        *,
        abs(100 * held_cents) // nullif(abs(owed_cents), 0) AS whole,
        2 * (abs(100 * held_cents) % nullif(abs(owed_cents), 0)) - abs(owed_cents) AS past_half
    FROM workings
),
carrying AS (
    SELECT
        *,
        (0.01 * CASE
            WHEN owed_cents IS NULL OR owed_cents = 0 AND held_cents = 0 THEN NULL
            WHEN owed_cents = 0 THEN if(held_cents > 0, 100, 0)
            WHEN sign(held_cents) <> sign(owed_cents) THEN 0
            ELSE least(100, whole + (past_half > 0 OR past_half = 0 AND whole % 2 = 1)::INT)::INT
        END)::DECIMAL(3, 2) AS cover,
        CASE
            WHEN type = 'rvlv' THEN bal_y_dd - lag(bal_y_dd) OVER (PARTITION BY account ORDER BY date)
            WHEN type IS NOT NULL THEN 0
        END::DECIMAL(20, 2) AS gca_m_dd_r,
        CASE
            WHEN type = 'rvlv' THEN bal_y_rd - lag(bal_y_rd) OVER (PARTITION BY account ORDER BY date)
            WHEN type IS NOT NULL THEN 0
        END::DECIMAL(20, 2) AS gca_m_rd_r,
        CASE WHEN type = 'term' THEN net WHEN type IS NOT NULL THEN 0 END::DECIMAL(20, 2) AS term_net,
        if(bal_cl > bal_op, term_net, 0) AS gca_m_dd_t,
        if(bal_cl < bal_op AND bal_cl = 0, term_net, 0) AS gca_m_rd_t_f,
        if(bal_cl < bal_op AND bal_cl <> 0, term_net, 0) AS gca_m_rd_t,
        (gca_cl::DECIMAL(20, 2) - bal_cl - gca_op + bal_op)::DECIMAL(20, 2) AS gca_m_oth,
        -wof_cl::DECIMAL(20, 2) AS gca_m_wof
    FROM quotients
),
allowance AS (
    SELECT
        *,
        (-cover * gca_m_dd_r)::DECIMAL(24, 4) AS ecl_m_dd_r,
        (-cover * gca_m_dd_t)::DECIMAL(24, 4) AS ecl_m_dd_t,
        (-cover * gca_m_rd_t_f)::DECIMAL(24, 4) AS ecl_m_rd_t_f,
        (-cover * gca_m_rd_t)::DECIMAL(24, 4) AS ecl_m_rd_t,
        (-cover * gca_m_rd_r)::DECIMAL(24, 4) AS ecl_m_rd_r,
        wof_cl::DECIMAL(24, 4) AS ecl_m_wof,
        CASE
            WHEN ctgy_cl = 1 AND pryr <> 0 THEN ecl_cl::DECIMAL(20, 2) + pryr
            WHEN ctgy_cl <> 1 AND prlt <> 0 THEN ecl_cl::DECIMAL(20, 2) + prlt
            ELSE 0
        END::DECIMAL(24, 4) AS ecl_m_prm
    FROM carrying
),
transferred AS (
    SELECT
        *,
        gca_m_dd_r + gca_m_dd_t + gca_m_rd_t_f + gca_m_rd_t + gca_m_rd_r AS gca_flows,
        ecl_m_dd_r + ecl_m_dd_t + ecl_m_rd_t_f + ecl_m_rd_t + ecl_m_rd_r AS ecl_flows,
        (-ecl_flows - ecl_m_wof - ecl_m_prm + ecl_cl - ecl_op)::DECIMAL(24, 4) AS residual,
        if(ctgy_dir = 'U', 0, residual) AS ecl_m_rem_mig,
        if(ctgy_dir = 'U', residual, 0) AS ecl_m_rem,
        CASE
            WHEN ctgy_dir = 'U' THEN 0 WHEN pre_post = 'post' THEN gca_op ELSE gca_op + gca_flows
        END::DECIMAL(20, 2) AS gca_m_tfr_i,
        CASE
            WHEN ctgy_dir = 'U' THEN 0 WHEN pre_post = 'post' THEN ecl_op ELSE ecl_op + ecl_flows
        END::DECIMAL(24, 4) AS ecl_m_tfr_i,
        -gca_m_tfr_i AS gca_m_tfr_o,
        -ecl_m_tfr_i AS ecl_m_tfr_o
    FROM allowance
)
SELECT
    *,
    (list_sum(list_value(*COLUMNS('^gca_m_'))) + gca_op - gca_cl)::DECIMAL(24, 4) AS gca_ch,
    (list_sum(list_value(*COLUMNS('^ecl_m_'))) + ecl_op - ecl_cl)::DECIMAL(24, 4) AS ecl_ch
FROM transferred
