SELECT client_id, subprogram_id, month_year,
       coalesce(f.total_cards, 0) AS fact_cards, coalesce(f.total_load, 0) AS fact_load,
       coalesce(f.breakage, 0) AS fact_breakage, coalesce(c.total_cards, 0) AS detail_cards,
       coalesce(c.total_load, 0) AS detail_load, coalesce(c.breakage, 0) AS detail_breakage,
       CASE WHEN f.total_cards IS NULL THEN 'no_fact' WHEN c.total_cards IS NULL THEN 'no_cards' ELSE 'differs' END AS finding
FROM (${monthly_fact_totals}) f FULL JOIN (${monthly_card_totals}) c USING (client_id, subprogram_id, month_year)
WHERE fact_cards <> detail_cards OR fact_load <> detail_load OR fact_breakage <> detail_breakage
