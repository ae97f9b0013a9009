WITH booked AS (
    SELECT *, strftime(last_day(make_date(month_year % 10000, month_year // 10000, 1)), '%m%d%Y') AS doc_date
    FROM (${owned_summaries}) WHERE current_month_breakage <> 0
)
SELECT month_year, CASE WHEN current_month_breakage > 0 THEN 'INVOICE' ELSE 'CREDIT MEMO' END AS doc_type,
       doc_date || ' ' || company_id || ' ' || currency AS doc_number, doc_date,
       doc_date || ' ' || company_id || ' ' || currency AS doc_description,
       upper(vendor_id) AS vendor_id, 'BEST WAY' AS shipping_method,
       sum(abs(current_month_breakage))::DECIMAL(19, 4) AS purchases,
       coalesce(MAP {
           'USD': 'Z-US$', 'CAD': 'Z-C$', 'GBP': 'Z-UK', 'EUR': 'Z-EURO', 'AUD': 'Z-AUD',
           'HKD': 'Z-HKD', 'JPY': 'Z-JPY', 'ZAR': 'Z-SA', 'INR': 'Z-INR'  -- the payables system's codes
       }[currency], '') AS currency_code
FROM booked
GROUP BY ALL
