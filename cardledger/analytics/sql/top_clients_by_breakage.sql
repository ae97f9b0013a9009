WITH clients AS (
    SELECT month_year, currency, client_id, coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage
    FROM (${cards_with_currency}) WHERE currency IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_year, currency ORDER BY breakage DESC, client_id) AS place,
           (breakage * 10000)::HUGEINT AS part,
           (sum(greatest(breakage, 0)) OVER (PARTITION BY month_year, currency) * 10000)::HUGEINT AS whole
    FROM clients
)
SELECT month_year, currency, place::INT AS rank_no, client_id, breakage,
       (if(part > 0, (20000 * part + whole) // (2 * whole), NULL)::DECIMAL(25, 0) * 0.01)::DECIMAL(8, 2) AS share_pct
FROM ranked
WHERE place <= 10
