WITH clients AS (
    SELECT DISTINCT report_id, month_year, try_cast(item AS BIGINT) AS client_id
    FROM (SELECT report_id, month_year, unnest(string_split(client_ids, ',')) AS item FROM report_month)
    WHERE regexp_full_match(item, ' *[+-]?[0-9]+ *')
), listed AS (
    SELECT report_id, month_year, count(DISTINCT client_id) AS clients, sum(breakage) AS breakage
    FROM clients LEFT JOIN program_month USING (client_id, month_year) GROUP BY report_id, month_year
), stated AS (
    SELECT report_id, month_year, sum(total_breakage) AS breakage FROM report_month GROUP BY report_id, month_year
)
SELECT report_id, month_year, coalesce(l.clients, 0) AS client_count,
       coalesce(s.breakage, 0)::DECIMAL(19, 4) AS stated_breakage,
       coalesce(l.breakage, 0)::DECIMAL(19, 4) AS fact_breakage,
       (stated_breakage - fact_breakage)::DECIMAL(19, 4) AS difference
FROM stated s LEFT JOIN listed l USING (report_id, month_year)
