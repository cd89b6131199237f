WITH months AS {account_balances},
compared AS (
    SELECT
        m.account, m.date, arg_min(earlier.ctgy_op, earlier.date) AS ctgy_start, m.ctgy_cl,
        (count(*) FILTER (earlier.ctgy_op <> earlier.ctgy_cl))::INT AS changes
    FROM months m
    JOIN months earlier
        ON earlier.account = m.account AND year(earlier.date) = year(m.date) AND earlier.date <= m.date
    WHERE earlier.ctgy_op IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE sign(ctgy_cl - ctgy_start)
        WHEN 1 THEN 'deteriorated'
        WHEN -1 THEN 'improved'
        ELSE if(changes > 0, 'round_trip', 'unchanged')
    END AS indicator
FROM compared
