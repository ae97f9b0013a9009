WITH points AS (
    SELECT client_id, subprogram_id, (month_index - (2020 * 12 + 2))::HUGEINT AS x, (breakage * 10000)::HUGEINT AS y
    FROM (${monthly_fact_totals})
), lines AS (
    SELECT client_id, subprogram_id, count(*) AS month_count,
           10000 * (count(*) * sum(x * x) - sum(x) * sum(x)) AS divisor,
           (count(*) * sum(x * y) - sum(x) * sum(y)) / divisor AS slope,
           (sum(x * x) * sum(y) - sum(x) * sum(x * y)) / divisor AS intercept
    FROM points WHERE x < 0 GROUP BY client_id, subprogram_id HAVING count(*) >= 3
)
SELECT client_id, subprogram_id, month_count, if(abs(slope) > 0.000001, slope, 0) AS monthly_trend,
       if(abs(intercept) > 0.000001, intercept, 0) AS forecast_breakage
FROM lines
