WITH book AS {dated_snapshots},
months AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM book
)
SELECT
    date,
    last_day(date) AS month_end,
    row_number() OVER (ORDER BY date)::INT AS month_no,
    date = min(date) OVER () AS is_base,
    count(cust) AS accounts_reported
FROM months LEFT JOIN book USING (date)
GROUP BY date
