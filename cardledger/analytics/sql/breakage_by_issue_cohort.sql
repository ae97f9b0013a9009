WITH terms AS (
    SELECT currency, date_trunc('month', create_date)::DATE AS issue_month,
           date_diff('month', create_date, expiration_date)::INT AS term_months, count(*) AS card_count,
           count(*) FILTER (value_load > 0 AND c.breakage >= value_load) AS unused_cards,
           coalesce(sum(value_load), 0)::DECIMAL(19, 4) AS total_load,
           coalesce(sum(c.breakage), 0)::DECIMAL(19, 4) AS breakage
    FROM (${cards_with_currency}) c WHERE create_date <= expiration_date GROUP BY ALL
)
SELECT *, (sum(breakage) OVER (PARTITION BY currency, issue_month ORDER BY term_months))::DECIMAL(19, 4)
              AS cohort_breakage_to_date
FROM terms
