WITH RECURSIVE covers AS (
    SELECT unit AS holder, unit FROM reporting_units
    UNION
    SELECT holder, child.unit FROM covers JOIN reporting_units child ON child.parent_unit = covers.unit
)
SELECT
    holder AS unit, ccy, date, bal_type, ctgy, m_type, sum(tran_ccy) AS amount, count(*) AS entries
FROM {booked_entries} LEFT JOIN covers USING (unit)
GROUP BY ALL
