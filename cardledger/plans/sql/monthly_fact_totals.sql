-- The facts summed per program and month, nulls as 0.
SELECT client_id, subprogram_id, month_year, month_year % 10000 * 12 + month_year // 10000 - 1 AS month_index,
       coalesce(sum(total_cards), 0)::BIGINT AS total_cards,
       coalesce(sum(total_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage
FROM program_month
GROUP BY client_id, subprogram_id, month_year
