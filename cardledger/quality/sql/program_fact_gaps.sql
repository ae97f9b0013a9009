WITH present AS (
    SELECT client_id, subprogram_id, month_index
    FROM (${monthly_fact_totals}) SEMI JOIN (${integer_dimension}) USING (client_id, subprogram_id)
), missing AS (
    SELECT client_id, subprogram_id, unnest(generate_series(min(month_index), 2020 * 12 + 1)) AS month_index
    FROM present GROUP BY client_id, subprogram_id
    EXCEPT
    SELECT * FROM present
), runs AS (
    SELECT *, ((month_index % 12 + 1) * 10000 + month_index // 12)::INT AS month_year,
           month_index - row_number() OVER (PARTITION BY client_id, subprogram_id ORDER BY month_index) AS run
    FROM missing
)
SELECT client_id, subprogram_id, arg_min(month_year, month_index) AS first_month_year,
       arg_max(month_year, month_index) AS last_month_year, count(*)::INT AS missing_months
FROM runs
GROUP BY client_id, subprogram_id, run
