SELECT month_year, c.currency AS sheet_currency, program_currency, count(*) AS card_count,
       count(DISTINCT client_id) AS client_count,
       coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage
FROM (${cards_with_currency}) c
JOIN (
    SELECT client_id, subprogram_id, max(currency) AS program_currency FROM (${integer_dimension}) GROUP BY ALL
) USING (client_id, subprogram_id)
WHERE c.currency <> program_currency
GROUP BY ALL
