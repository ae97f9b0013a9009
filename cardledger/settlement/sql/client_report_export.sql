WITH stated AS (
    SELECT report_id, 'stored' AS origin, total_breakage, breakage_owed FROM report_month WHERE month_year = 22020
    UNION ALL
    SELECT report_id, 'settled', total_breakage, breakage_owed FROM (${client_settlement_calculation})
    WHERE report_id NOT IN (SELECT report_id FROM report_month WHERE month_year = 22020)
), lines AS (
    SELECT report_id, count(*) AS cards, sum(breakage) AS breakage FROM (${report_card_lines}) GROUP BY report_id
)
SELECT report_id, company_id, origin, count(*) AS statement_rows, coalesce(cards, 0) AS card_rows,
       coalesce(sum(total_breakage), 0)::DECIMAL(19, 4) AS stated_breakage,
       coalesce(breakage, 0)::DECIMAL(19, 4) AS card_breakage,
       coalesce(sum(breakage_owed), 0)::DECIMAL(19, 4) AS breakage_owed
FROM report_defs JOIN companies USING (company_id) JOIN stated USING (report_id) LEFT JOIN lines USING (report_id)
WHERE is_active AND NOT is_deleted
GROUP BY report_id, company_id, origin, cards, breakage
