WITH months AS (
    SELECT
        *,
        max(date) OVER () AS panel_end,
        year * 12 + mth - row_number() OVER (PARTITION BY account, ctgy_cl, type, ccy ORDER BY date)
            AS island
    FROM {account_balances}
    WHERE observed
)
SELECT
    account,
    row_number() OVER (PARTITION BY account ORDER BY min(date))::INT AS version_no,
    min(date) AS valid_from,
    (nullif(max(date), panel_end) + INTERVAL 1 MONTH)::DATE AS valid_to,
    count(*)::INT AS months,
    ctgy_cl, type, ccy
FROM months
GROUP BY account, ctgy_cl, type, ccy, island, panel_end
