WITH clients AS (
    SELECT client_id, coalesce(sum(breakage), 0)::DECIMAL(19, 4) AS breakage
    FROM program_month WHERE month_year = 22020 GROUP BY client_id
)
SELECT client_id, breakage, count(report_id) AS live_reports,
       coalesce(sum(client_share), 0)::DECIMAL(15, 2) AS total_share,
       (breakage * total_share * 0.01)::DECIMAL(19, 4) AS shared_breakage,
       CASE WHEN live_reports = 0 THEN 'unlisted' WHEN total_share > 100 THEN 'overshared' ELSE 'shared' END AS coverage
FROM clients LEFT JOIN (${live_report_clients}) USING (client_id) LEFT JOIN report_defs USING (report_id)
GROUP BY client_id, breakage
