WITH laid_out AS (
    SELECT row_id, currency, breakage,
           sum(breakage) OVER (PARTITION BY currency ORDER BY row_id) AS running,
           sum(breakage) OVER (PARTITION BY currency) AS total
    FROM (${cards_with_currency}) WHERE month_year = 22020 AND breakage > 0
)
SELECT row_id, currency, breakage, running::DECIMAL(19, 4) AS running_breakage, count(*)::INT AS hits
FROM laid_out
JOIN range(1, 51) points(k) ON total * (2 * k - 1) > 100 * (running - breakage) AND total * (2 * k - 1) <= 100 * running
GROUP BY ALL
