WITH dimension AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, subprogram_id) AS program_rows
    FROM (${integer_dimension}) WHERE client_id IS NOT NULL
)
SELECT client_id, count(*) AS dimension_rows,
       count(DISTINCT subprogram_id) FILTER (program_rows > 1) AS repeated_programs,
       count(DISTINCT currency) AS currency_count, count(DISTINCT client_name) AS name_count,
       count(DISTINCT lower(rtrim(client_name, ' '))) AS folded_name_count
FROM dimension
GROUP BY client_id
HAVING repeated_programs > 0 OR currency_count > 1 OR name_count > 1
