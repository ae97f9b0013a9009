SELECT c.company_id, c.company_name, count(DISTINCT r.report_id) AS live_reports,
       count(DISTINCT r.report_id) FILTER (s.month_year = 22020) AS summarized_reports,
       arg_max(s.month_year, make_date(s.month_year % 10000, s.month_year // 10000, 1)) AS latest_month_year
FROM companies c
JOIN report_defs r USING (company_id)
LEFT JOIN report_month s USING (report_id)
WHERE r.is_active AND NOT r.is_deleted
GROUP BY c.company_id, c.company_name
