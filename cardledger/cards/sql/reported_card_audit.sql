WITH derived AS (
    SELECT proxy_number, month_year, count(*) AS cards, sum(value_load) AS loaded, sum(breakage) AS remaining
    FROM (${card_breakage_derivation}) GROUP BY ALL
), reported AS (
    SELECT proxy_number, month_year, count(*) AS cards, sum(value_load) AS loaded, sum(breakage) AS remaining
    FROM cards WHERE make_date(month_year % 10000, month_year // 10000, 1) <= DATE '2020-02-01' GROUP BY ALL
)
SELECT proxy_number, month_year,
       coalesce(d.cards, 0) AS derived_cards, coalesce(d.loaded, 0)::DECIMAL(19, 4) AS derived_load,
       coalesce(d.remaining, 0)::DECIMAL(19, 4) AS derived_breakage,
       coalesce(r.cards, 0) AS reported_cards, coalesce(r.loaded, 0)::DECIMAL(19, 4) AS reported_load,
       coalesce(r.remaining, 0)::DECIMAL(19, 4) AS reported_breakage,
       CASE WHEN reported_cards = 0 THEN 'unreported' WHEN derived_cards = 0 THEN 'unsupported'
            WHEN derived_cards <> reported_cards THEN 'count_differs' ELSE 'amount_differs' END AS finding
FROM derived d FULL JOIN reported r USING (proxy_number, month_year)
WHERE proxy_number <> '0000000000000'
  AND (derived_cards <> reported_cards OR derived_load <> reported_load OR derived_breakage <> reported_breakage)
