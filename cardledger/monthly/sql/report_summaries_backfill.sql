WITH due AS (
    SELECT * FROM (${live_report_clients})
    WHERE report_id NOT IN (SELECT report_id FROM report_month WHERE month_year = 22020)
), currencies AS (
    SELECT report_id, max(currency) AS currency FROM due JOIN (${integer_dimension}) USING (client_id) GROUP BY report_id
)
SELECT report_id, month_year, currency, count(*) AS total_cards,
       coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
       coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS total_breakage
FROM due JOIN cards USING (client_id) LEFT JOIN currencies USING (report_id)
WHERE month_year = 22020
GROUP BY report_id, month_year, currency
