WITH months AS (
    SELECT client_id, month_year, month_index, sum(breakage)::DECIMAL(19, 4) AS breakage
    FROM (${monthly_fact_totals}) GROUP BY ALL
)
SELECT m.client_id, m.month_year, m.breakage, p.breakage AS prior_month_breakage, y.breakage AS prior_year_breakage,
       (m.breakage - p.breakage)::DECIMAL(19, 4) AS month_change, (m.breakage - y.breakage)::DECIMAL(19, 4) AS year_change
FROM months m
LEFT JOIN months p ON p.client_id = m.client_id AND p.month_index = m.month_index - 1
LEFT JOIN months y ON y.client_id = m.client_id AND y.month_index = m.month_index - 12
