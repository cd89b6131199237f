WITH book AS {accepted_snapshots}
SELECT
    copy_no::INT AS copy_no,
    book.* REPLACE (cust + (copy_no - 1) * (SELECT max(cust) - min(cust) + 1 FROM book) AS cust)
FROM book, generate_series(1, 5) copies(copy_no)
