WITH funded AS (
    SELECT *, (total_load * 10000)::HUGEINT AS l, (breakage * 10000)::HUGEINT AS b
    FROM (${monthly_fact_totals}) WHERE total_load > 0
), shares AS (
    SELECT client_id, subprogram_id, month_year,
           ((sign(b) * ((20000 * abs(b) + l) // (2 * l)))::DECIMAL(25, 0) * 0.01)::DECIMAL(19, 2) AS breakage_pct
    FROM funded
    QUALIFY count(*) OVER (PARTITION BY client_id, subprogram_id) >= 6
), centred AS (
    SELECT *, median(breakage_pct::DECIMAL(19, 4)) OVER (PARTITION BY client_id, subprogram_id) AS median_pct FROM shares
)
SELECT *, (median(abs(breakage_pct - median_pct)) OVER (PARTITION BY client_id, subprogram_id))::DECIMAL(19, 4)
              AS typical_deviation
FROM centred
QUALIFY typical_deviation > 0 AND abs(breakage_pct - median_pct) > 5 * typical_deviation
