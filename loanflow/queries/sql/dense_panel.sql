WITH book AS {dated_snapshots},
accounts AS (
    SELECT
        cust,
        unit,
        arg_min(ccy, date) FILTER (ccy IS NOT NULL) AS ccy,
        arg_min(type, date) FILTER (type IS NOT NULL) AS type
    FROM book
    GROUP BY ALL
),
grid AS (
    SELECT
        *,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 MONTH) FROM book))::DATE AS date
    FROM accounts
)
SELECT
    g.cust || '_' || coalesce(g.unit::VARCHAR, 'NA') AS account,
    g.date,
    b.cust IS NOT NULL AS observed,
    g.cust, b.year, b.mth, g.unit,
    coalesce(b.ccy, g.ccy) AS ccy,
    coalesce(b.type, g.type) AS type,
    b.stage, b.poci,
    coalesce(gca, 0) AS gca, coalesce(bal, 0) AS bal, coalesce(ecl, 0) AS ecl,
    coalesce(wof, 0) AS wof, coalesce(pryr, 0) AS pryr, coalesce(prlt, 0) AS prlt
FROM grid g
LEFT JOIN book b ON b.cust = g.cust AND b.unit IS NOT DISTINCT FROM g.unit AND b.date = g.date
