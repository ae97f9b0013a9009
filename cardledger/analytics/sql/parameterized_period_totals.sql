WITH fragments AS (
    SELECT unnest(['Rewards', '''', '%', '']) AS fragment
)
SELECT 'cards' AS table_name, fragment, count(month_year) AS matched_rows,
       coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load
FROM fragments LEFT JOIN cards ON month_year = 22020 AND contains(client_name, fragment) GROUP BY fragment
UNION ALL
SELECT 'program_month', fragment, count(month_year), coalesce(sum(total_load), 0)::DECIMAL(19, 4)
FROM fragments LEFT JOIN program_month ON month_year = 22020 AND contains(client_name, fragment) GROUP BY fragment
