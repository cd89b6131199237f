WITH exposures AS (
    SELECT date, ccy, sum(gca) AS exposure
    FROM {dated_snapshots} LEFT JOIN loan_accounts USING (cust)
    WHERE gca > 0
    GROUP BY date, ccy, coalesce('party ' || borrower_id, 'loan ' || cust)
),
ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS place,
        sum(exposure) OVER largest_first AS running,
        sum(exposure) OVER (PARTITION BY date, ccy) AS gca
    FROM exposures
    WINDOW largest_first AS (PARTITION BY date, ccy ORDER BY exposure DESC ROWS UNBOUNDED PRECEDING)
)
SELECT
    date, ccy, count(*) AS borrowers, gca,
    sum(exposure::DOUBLE / gca::DOUBLE) FILTER (place <= 10) AS top10_share,
    sum((exposure::DOUBLE / gca::DOUBLE) ** 2) AS herfindahl,
    1 + count(*) FILTER (2 * running < gca) AS borrowers_for_half
FROM ranked
GROUP BY date, ccy, gca
