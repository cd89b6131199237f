-- Walks forward from each original loan; what is never reached lies in or behind a loop.
WITH RECURSIVE chains AS (
    SELECT
        cust, cust AS original_cust, opened_on AS original_opened_on, 0 AS refinancings,
        if(refinanced_from IS NULL, 'complete', 'broken') AS status
    FROM loan_accounts
    WHERE refinanced_from IS NULL OR refinanced_from NOT IN (SELECT cust FROM loan_accounts)
    UNION ALL
    SELECT later.cust, original_cust, original_opened_on, refinancings + 1, status
    FROM chains JOIN loan_accounts later ON later.refinanced_from = chains.cust
)
SELECT cust, original_cust, original_opened_on, refinancings, coalesce(status, 'loop') AS status
FROM loan_accounts LEFT JOIN chains USING (cust)
