WITH stored AS (
    SELECT * FROM program_month WHERE month_year = 22020
), missing AS (
    SELECT client_id, subprogram_id FROM (${integer_dimension})
    WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
    EXCEPT
    SELECT client_id, subprogram_id FROM stored
), fetched AS (
    SELECT client_id, subprogram_id, total_cards, total_load, breakage, 'fetched' AS origin
    FROM (${monthly_card_totals}) ANTI JOIN stored USING (client_id, subprogram_id)
    WHERE month_year = 22020 AND client_id IN (SELECT client_id FROM missing)
), added AS (
    SELECT * FROM fetched
    UNION ALL
    SELECT client_id, subprogram_id, 0, 0, 0, 'zero' FROM missing ANTI JOIN fetched USING (client_id, subprogram_id)
), names AS (
    SELECT client_id, subprogram_id, max(client_name) AS client_name, max(subprogram_name) AS subprogram_name
    FROM program_names GROUP BY client_id, subprogram_id
)
SELECT *, 'stored' AS origin FROM stored
UNION ALL
SELECT client_id, subprogram_id, 22020, client_name, subprogram_name, total_cards, total_load, breakage,
       TIMESTAMP '2020-04-15 00:00:00', origin
FROM added LEFT JOIN names USING (client_id, subprogram_id)
