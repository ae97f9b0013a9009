SELECT client_id, subprogram_id, to_date_mode, count(*) AS fact_rows, sum(total_cards)::BIGINT AS total_cards,
       sum(total_load)::DECIMAL(19, 4) AS total_load, sum(breakage)::DECIMAL(19, 4) AS breakage
FROM (
    SELECT *, 'same_months' AS to_date_mode FROM program_month
    WHERE month_year % 10000 <= 2020 AND month_year // 10000 <= 2
    UNION ALL
    SELECT *, 'chronological' FROM program_month
    WHERE make_date(month_year % 10000, month_year // 10000, 1) <= DATE '2020-02-01'
)
GROUP BY client_id, subprogram_id, to_date_mode
