SELECT r.*, a.approval_id, a.amount AS approved_amount
FROM (
    SELECT DISTINCT cust, unit, year, mth, wof, loaded_at
    FROM loan_snapshots
    WHERE cust IS NOT NULL AND wof > 0
) r
LEFT JOIN (SELECT DISTINCT * FROM write_off_approvals) a
    ON a.cust = r.cust AND a.unit = r.unit
    AND a.approved_at BETWEEN r.loaded_at - INTERVAL 60 DAY AND r.loaded_at
