SELECT detail_id, work_of_date::DATE AS work_date, count(*) AS copies,
       CASE WHEN work_of_date IS NULL THEN 'no_date'
            WHEN client_id IS NULL OR subprogram_id IS NULL THEN 'no_program'
            WHEN proxy_number IS NULL THEN 'no_proxy'
            ELSE 'loaded' END AS outcome
FROM feed_detail LEFT JOIN feed_header USING (header_id)
GROUP BY ALL
