WITH numbered AS (
    SELECT row_id, month_year, currency,
           row_number() OVER (PARTITION BY month_year, currency ORDER BY row_id) AS seq_no
    FROM (${cards_with_currency})
)
SELECT *, (seq_no + 99) // 100 AS page_no,
       coalesce(currency, 'null') || CASE WHEN seq_no > 100 THEN '_' || page_no ELSE '' END AS page_name
FROM numbered
