SELECT row_id, date_trunc('day', create_date) AS day_start,
       date_trunc('day', create_date) - INTERVAL 1 DAY AS prior_day,
       date_trunc('month', create_date) - INTERVAL 1 MONTH AS prior_month,
       date_trunc('quarter', create_date) - INTERVAL 3 MONTH AS prior_quarter,
       date_trunc('year', create_date) - INTERVAL 1 YEAR AS prior_year,
       date_trunc('month', create_date) + INTERVAL 1 MONTH AS next_month,
       (date_trunc('month', create_date) - INTERVAL 5 MONTH)::DATE AS five_months_back
FROM cards
