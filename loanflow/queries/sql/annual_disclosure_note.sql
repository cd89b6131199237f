WITH months AS (
    SELECT
        date,
        year(date)::INT AS year,
        date = min(date) OVER (PARTITION BY year(date)) AS opens_year,
        date = max(date) OVER (PARTITION BY year(date)) AS closes_year
    FROM {reporting_calendar}
    WHERE NOT is_base
),
offered AS (
    SELECT
        year, ccy, bal_type, ctgy, amount,
        CASE
            WHEN m_type = 'op' AND opens_year THEN 'opening'
            WHEN m_type = 'cl' AND closes_year THEN 'closing'
            WHEN m_type LIKE 'm.dd%' THEN 'drawdowns'
            WHEN m_type LIKE 'm.rd%' THEN 'repayments'
            WHEN m_type LIKE 'tfr%' THEN 'transfers'
            WHEN m_type = 'm.wof' THEN 'write_offs'
            WHEN m_type = 'm.prm' THEN 'methodology'
            WHEN m_type LIKE 'm.rem%' THEN 'remeasurement'
            WHEN m_type = 'm.oth' THEN 'other'
        END AS own_line,
        unnest([
            'opening', 'closing', 'drawdowns', 'repayments', 'transfers', 'write_offs',
            'methodology', 'remeasurement', 'other', 'unexplained'
        ]) AS line_item
    FROM {category_roll_forward} JOIN months USING (date)
),
weighed AS (
    SELECT
        *,
        CASE
            WHEN own_line = line_item THEN amount
            WHEN line_item <> 'unexplained' OR own_line IS NULL THEN 0
            WHEN own_line = 'closing' THEN amount
            ELSE -amount
        END AS part
    FROM offered
)
SELECT
    year, ccy, bal_type, line_item,
    sum(if(ctgy = 1, part, 0)) AS ctgy_1,
    sum(if(ctgy = 2, part, 0)) AS ctgy_2,
    sum(if(ctgy = 3, part, 0)) AS ctgy_3,
    sum(if(ctgy = 4, part, 0)) AS ctgy_4,
    sum(if(ctgy = 5, part, 0)) AS ctgy_5,
    sum(part) AS total
FROM weighed
GROUP BY ALL
