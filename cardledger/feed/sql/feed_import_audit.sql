WITH headers AS (
    SELECT header_id, work_of_date::DATE AS work_date FROM feed_header WHERE work_of_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date FROM headers
), days AS (
    SELECT work_date, count(header_id) AS header_count, max(header_id) AS header_id
    FROM calendar LEFT JOIN headers USING (work_date) GROUP BY work_date
)
SELECT d.*,
       (SELECT count(*) FROM feed_detail f WHERE f.header_id = d.header_id) AS rows_read,
       (SELECT count(DISTINCT detail_id) FROM feed_detail f WHERE f.header_id = d.header_id) AS records_read,
       (SELECT count(*) FROM feed_detail f JOIN headers h USING (header_id)
        WHERE h.work_date = d.work_date AND h.header_id <> d.header_id) AS rows_skipped,
       EXISTS (SELECT 1 FROM headers h WHERE h.work_date > d.work_date AND h.header_id < d.header_id) AS is_late
FROM days d
