SELECT
    row_number() OVER (
        ORDER BY cust, date, bal_type, list_position(
            ['cl', 'm.dd.r', 'm.dd.t', 'm.oth', 'm.prm', 'm.rd.r', 'm.rd.t', 'm.rd.t.f', 'm.rem',
             'm.rem.mig', 'in', 'out', 'm.wof', 'op'],
            if(m_type LIKE 'tfr%', if(ctgy = ctgy_cl, 'in', 'out'), m_type)
        )
    ) AS row_no,
    *
FROM {movement_ledger}
