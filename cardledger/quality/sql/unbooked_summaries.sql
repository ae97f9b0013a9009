SELECT s.report_id, s.month_year, s.currency, s.current_month_breakage, r.company_id,
       CASE WHEN r.report_id IS NULL THEN 'unknown_report'
            WHEN (r.is_active AND NOT r.is_deleted) IS NOT TRUE THEN 'not_live'
            WHEN c.company_id IS NULL THEN 'unknown_company'
            WHEN s.current_month_breakage IS NULL THEN 'no_amount'
            WHEN r.vendor_id IS NULL THEN 'no_vendor'
            -- The currencies that the payables system has a code for.
            WHEN (s.currency IN ('USD', 'CAD', 'GBP', 'EUR', 'AUD', 'HKD', 'JPY', 'ZAR', 'INR')) IS NOT TRUE
                THEN 'unknown_currency'
       END AS reason
FROM report_month s
LEFT JOIN report_defs r ON r.report_id = s.report_id
LEFT JOIN companies c ON c.company_id = r.company_id
WHERE s.current_month_breakage IS DISTINCT FROM 0 AND reason IS NOT NULL
