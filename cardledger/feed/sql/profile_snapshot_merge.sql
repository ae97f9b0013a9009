WITH snapshot AS (
    SELECT proxy_number, max(detail_id) AS stored_id
    FROM feed_detail JOIN feed_header USING (header_id)
    WHERE work_of_date < TIMESTAMP '2020-02-01 00:00:00'
    GROUP BY proxy_number
)
SELECT proxy_number, detail_id, first_name, last_name, address1, address2, city, state_code, postal_code, country_code,
       CASE WHEN stored_id IS NULL THEN 'inserted' WHEN detail_id > stored_id THEN 'updated' ELSE 'kept' END AS merge_action
FROM (${newest_records}) LEFT JOIN snapshot USING (proxy_number)
