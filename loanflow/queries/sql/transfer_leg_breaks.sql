WITH transfers AS (
    SELECT
        cust, date, bal_type, m_type, count(*) AS legs, sum(amount) AS net,
        list(ctgy) AS booked, bool_or(tran_ccy IS NULL) AS blank
    FROM {archived_entries}
    WHERE m_type LIKE 'tfr.%'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (booked, blank),
    CASE
        WHEN legs <> 2 THEN 'leg_count'
        WHEN list_unique(booked) <> 2 OR m_type NOT IN (
            'tfr.' || booked[1] || '.' || booked[2], 'tfr.' || booked[2] || '.' || booked[1]
        ) THEN 'category'
        WHEN blank OR net <> 0 THEN 'amount'
    END AS problem
FROM transfers
WHERE problem IS NOT NULL
