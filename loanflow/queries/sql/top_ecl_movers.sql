WITH changes AS (
    SELECT
        date, ccy, account,
        (ecl_cl::DECIMAL(20, 2) - ecl_op)::DECIMAL(20, 2) AS ecl_change,
        [
            coalesce(x, 0) FOR x IN [
                list_sum([ecl_m_dd_r, ecl_m_dd_t, ecl_m_rd_t_f, ecl_m_rd_t, ecl_m_rd_r]),
                ecl_m_wof, ecl_m_prm, ecl_m_rem_mig, ecl_m_rem
            ]
        ] AS parts,
        [abs(x) FOR x IN parts] AS sizes,
        list_position(sizes, list_max(sizes)) AS main
    FROM {account_movements}
    WHERE ecl_change <> 0
)
SELECT
    date,
    ccy,
    row_number() OVER (PARTITION BY date, ccy ORDER BY abs(ecl_change) DESC, account)::INT AS place,
    account AS cust,
    ecl_change,
    ['flows', 'write_off', 'methodology', 'migration', 'remeasurement'][main] AS driver,
    parts[main]::DECIMAL(24, 4) AS driver_amount
FROM changes
QUALIFY place <= 10
