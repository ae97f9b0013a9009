-- The cards summed per program and month, nulls as 0, ignoring cards with a null id.
SELECT client_id, subprogram_id, month_year, count(*) AS total_cards,
       coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage
FROM cards
WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
GROUP BY client_id, subprogram_id, month_year
