WITH entries AS {archived_entries},
proofs AS (
    SELECT
        cust, date, bal_type, ctgy,
        sum(if(m_type = 'op', amount, 0)) AS opening,
        sum(if(m_type IN ('op', 'cl'), 0, amount)) AS movements,
        sum(if(m_type = 'cl', amount, 0)) AS closing,
        opening + movements - closing AS gap
    FROM entries
    WHERE date > (SELECT min(date) FROM entries)
    GROUP BY cust, date, bal_type, ctgy
)
SELECT *, sum(gap) OVER (PARTITION BY cust, date, bal_type) = 0 AS misbooked
FROM proofs
QUALIFY gap <> 0
