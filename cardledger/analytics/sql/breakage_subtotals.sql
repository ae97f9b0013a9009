WITH priced AS (${cards_with_currency}), levels AS (
    SELECT 'program' AS row_level, month_year, currency, client_id, subprogram_id, value_load, breakage FROM priced
    UNION ALL
    SELECT 'client', month_year, currency, client_id, NULL, value_load, breakage FROM priced
    UNION ALL
    SELECT 'currency', month_year, currency, NULL, NULL, value_load, breakage FROM priced
)
SELECT row_level, month_year, currency, client_id, subprogram_id, count(*) AS card_count,
       coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage
FROM levels
GROUP BY ALL
