WITH usable AS (
    SELECT * REPLACE (lower(trim(ccy, ' ')) AS ccy) FROM fx_rates WHERE eur_rate > 0
),
months AS (
    SELECT
        ccy,
        unnest(generate_series(
            date_trunc('month', min(rate_date)), (SELECT max(rate_date) FROM fx_rates), INTERVAL 1 MONTH
        ))::DATE AS date
    FROM usable
    GROUP BY ccy
)
SELECT ccy, date, eur_rate, rate_date, (last_day(date) - rate_date)::INT AS age_days
FROM months JOIN usable USING (ccy)
WHERE rate_date <= last_day(date)
QUALIFY row_number() OVER (
    PARTITION BY ccy, date ORDER BY rate_date DESC, published_at DESC, eur_rate DESC
) = 1
