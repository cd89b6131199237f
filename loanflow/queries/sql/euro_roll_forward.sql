WITH rates AS {month_end_rates},
totals AS (
    SELECT
        lower(trim(ccy, ' ')) AS ccy, date, bal_type, ctgy,
        sum(if(m_type = 'op', amount, 0)) AS opening,
        sum(if(m_type IN ('op', 'cl'), 0, amount)) AS movements,
        sum(if(m_type = 'cl', amount, 0)) AS closing
    FROM {category_roll_forward}
    GROUP BY ALL
),
rated AS (
    SELECT t.*, if(t.ccy = 'eur', 1, r.eur_rate) AS now, if(t.ccy = 'eur', 1, p.eur_rate) AS prior
    FROM totals t
    LEFT JOIN rates r ON r.ccy = t.ccy AND r.date = t.date
    LEFT JOIN rates p ON p.ccy = t.ccy AND p.date = t.date - INTERVAL 1 MONTH
)
SELECT
    ccy, date, bal_type, ctgy,
    round(opening * prior, 2) AS opening_eur,
    round(movements * now, 2) AS movements_eur,
    round(opening * (now - prior), 2) AS fx_effect_eur,
    round(closing * now, 2) AS closing_eur
FROM rated
