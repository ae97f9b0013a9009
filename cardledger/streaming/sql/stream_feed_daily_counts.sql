SELECT work_of_date::DATE AS work_date, client_id, count(DISTINCT detail_id) AS record_count,
       count(DISTINCT detail_id) FILTER (first_name IS NULL AND last_name IS NULL) AS nameless_records
FROM feed_detail LEFT JOIN feed_header USING (header_id)
GROUP BY ALL
