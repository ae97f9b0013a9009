SELECT company_id, upper(company_name) AS company_name, upper(report_name) AS report_name, currency,
       breakage_owed, upper(remittance) AS remittance
FROM (${owned_summaries})
WHERE month_year = 22020 AND (breakage_owed <= 0) IS NOT TRUE
