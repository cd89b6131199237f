-- State 3 stands for impaired and 0 for repaid.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT
        type,
        ctgy_op AS source,
        CASE WHEN ctgy_cl IN (3, 5) THEN 3 WHEN bal_cl <= 0 THEN 0 ELSE ctgy_cl END AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY type, ctgy_op) AS share
    FROM {account_balances}
    WHERE bal_op > 0 AND ctgy_op IN (1, 2, 4)
    GROUP BY 1, 2, 3
),
outlook AS (
    SELECT type, ctgy_start, 0 AS horizon, ctgy_start AS state, 1::DOUBLE AS chance
    FROM (SELECT type, unnest([1, 2, 4]) AS ctgy_start FROM (SELECT unnest(['term', 'rvlv']) AS type))
    UNION ALL
    SELECT o.type, ctgy_start, horizon + 1, coalesce(target, state), sum(chance * coalesce(share, 1))
    FROM outlook o LEFT JOIN moves m ON m.type = o.type AND source = state
    WHERE horizon < 60
    GROUP BY ALL
)
SELECT
    type, ctgy_start, horizon,
    sum(if(state = 3, chance, 0)) AS p_impaired,
    sum(if(state = 0, chance, 0)) AS p_repaid
FROM outlook
WHERE horizon > 0
GROUP BY ALL
