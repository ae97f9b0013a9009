-- The feed records of each date's last import.
SELECT h.work_date, f.*
FROM feed_detail f
JOIN (
    SELECT work_of_date::DATE AS work_date, max(header_id) AS header_id
    FROM feed_header WHERE work_of_date IS NOT NULL GROUP BY 1
) h USING (header_id)
