WITH units AS (
    SELECT
        unit,
        count(*) AS total_rows,
        count(*) - count(cust) AS no_account,
        count(*) - count(*) FILTER (year BETWEEN 2000 AND 2099 AND mth BETWEEN 1 AND 12) AS bad_month,
        count(*) - count(*) FILTER (regexp_full_match(ccy, '[a-z]{3}')) AS bad_ccy,
        count(*) - count(*) FILTER (type IN ('term', 'rvlv')) AS bad_type,
        count(*) FILTER (gca IS NULL OR bal IS NULL OR ecl IS NULL) AS null_balance,
        count(*) FILTER (stage < 1 OR stage > 3) AS bad_stage,
        count(*) FILTER (poci <> 'Y' AND poci <> 'N') AS bad_poci,
        count(*) FILTER (ecl > 0) AS positive_ecl,
        count(*) FILTER (bal > 0 AND -ecl > bal) AS ecl_above_balance,
        count(*) FILTER (wof < 0) AS negative_wof
    FROM loan_snapshots
    GROUP BY unit
)
SELECT unit, check_name, total_rows, failed_rows, failed_rows / total_rows AS failed_share
FROM (UNPIVOT units ON COLUMNS(* EXCLUDE (unit, total_rows)) INTO NAME check_name VALUE failed_rows)
