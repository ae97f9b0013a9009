SELECT client_id, subprogram_id, month_year, count(*) AS total_cards,
       coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage, max(row_id) AS last_row_id
FROM cards
GROUP BY client_id, subprogram_id, month_year
