WITH entries AS {archived_entries},
closings AS (
    SELECT cust, bal_type, (date + INTERVAL 1 MONTH)::DATE AS date, sum(amount) AS amount
    FROM entries
    WHERE m_type = 'cl' AND entries.date < (SELECT max(date) FROM entries)
    GROUP BY ALL
),
openings AS (
    SELECT cust, bal_type, date, sum(amount) AS amount
    FROM entries
    WHERE m_type = 'op' AND date > (SELECT min(date) FROM entries)
    GROUP BY ALL
)
SELECT
    cust, bal_type, date,
    coalesce(closings.amount, 0) AS closing,
    coalesce(openings.amount, 0) AS opening,
    closing - opening AS difference
FROM closings FULL JOIN openings USING (cust, bal_type, date)
WHERE closing <> opening
