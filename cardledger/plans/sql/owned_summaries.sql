-- The summaries of live reports whose company is known.
SELECT s.*, r.company_id, r.report_name, r.vendor_id, r.remittance, r.client_share, c.company_name
FROM report_month s
JOIN report_defs r USING (report_id)
JOIN companies c ON c.company_id = r.company_id
WHERE r.is_active AND NOT r.is_deleted
