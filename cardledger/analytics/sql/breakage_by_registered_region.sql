SELECT c.month_year % 10000 AS report_year, c.currency,
       upper(trim(if(f.detail_id IS NULL, c.country_code, f.country_code), ' ')) AS country_code,
       upper(trim(if(f.detail_id IS NULL, c.state_code, f.state_code), ' ')) AS state_code,
       count(*) AS card_count, count(f.detail_id) AS registered_cards, sum(c.breakage)::DECIMAL(19, 4) AS breakage
FROM (${cards_with_currency}) c LEFT JOIN (${newest_records}) f USING (proxy_number)
WHERE c.breakage > 0
GROUP BY ALL
