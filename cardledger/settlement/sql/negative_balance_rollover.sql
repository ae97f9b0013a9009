WITH RECURSIVE months AS (
    SELECT report_id, month_year, coalesce(sum(current_month_breakage), 0)::DECIMAL(19, 4) AS earned,
           row_number() OVER (PARTITION BY report_id ORDER BY month_year % 10000, month_year) AS step
    FROM report_month GROUP BY report_id, month_year
), rolled AS (
    SELECT *, 0::DECIMAL(19, 4) AS carried_in FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, least(r.carried_in + r.earned, 0)::DECIMAL(19, 4)
    FROM rolled r JOIN months m ON m.report_id = r.report_id AND m.step = r.step + 1
)
SELECT report_id, month_year, earned, carried_in,
       greatest(carried_in + earned, 0)::DECIMAL(19, 4) AS payout,
       least(carried_in + earned, 0)::DECIMAL(19, 4) AS carried_out
FROM rolled
