WITH winners AS {stream_correction_upsert}
SELECT a.*, NULL::BIGINT AS correction_id
FROM {accepted_snapshots} a ANTI JOIN winners USING (cust, unit, year, mth)
UNION ALL
SELECT * EXCLUDE (issued_at, change_kind, versions)
FROM winners
WHERE change_kind = 'upsert'
