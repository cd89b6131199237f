-- The dense panel with categories and opening balances.
WITH implied AS (
    SELECT
        *,
        CASE
            WHEN coalesce(poci, 'N') = 'N' AND wof <> 0 THEN 3
            WHEN coalesce(poci, 'N') = 'N' AND stage BETWEEN 1 AND 3 THEN stage
            WHEN poci = 'N' AND stage IS NULL THEN 1
            WHEN poci = 'Y' AND (wof <> 0 OR stage = 3) THEN 5
            WHEN poci = 'Y' AND coalesce(stage, 1) IN (1, 2) THEN 4
        END AS own_ctgy
    FROM {dense_panel}
),
carried AS (
    SELECT
        *,
        coalesce(last_value(own_ctgy IGNORE NULLS) OVER (PARTITION BY account ORDER BY date), 1)
            AS ctgy_cl
    FROM implied
)
SELECT
    * EXCLUDE (gca, bal, ecl, wof),
    gca AS gca_cl, bal AS bal_cl, ecl AS ecl_cl, wof AS wof_cl,
    lag(gca) OVER life AS gca_op,
    lag(bal) OVER life AS bal_op,
    lag(ecl) OVER life AS ecl_op,
    lag(ctgy_cl) OVER life AS ctgy_op,
    first_value(bal) OVER life AS bal_pr,
    (sum(wof) OVER life)::DECIMAL(20, 2) AS wof_to_date
FROM carried
WINDOW life AS (PARTITION BY account ORDER BY date)
