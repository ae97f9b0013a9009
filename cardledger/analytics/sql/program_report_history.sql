WITH months AS (${monthly_fact_totals})
SELECT m.client_id, m.subprogram_id, m.month_year, m.total_cards, m.total_load, m.breakage,
       sum(e.total_cards)::BIGINT AS cards_to_date, sum(e.total_load)::DECIMAL(19, 4) AS load_to_date,
       sum(e.breakage)::DECIMAL(19, 4) AS breakage_to_date,
       (sum(e.breakage) FILTER (e.month_year // 10000 <= m.month_year // 10000))::DECIMAL(19, 4) AS same_months_breakage
FROM months m
JOIN months e ON e.client_id = m.client_id AND e.subprogram_id = m.subprogram_id AND e.month_index <= m.month_index
GROUP BY ALL
