WITH records AS (
    SELECT DISTINCT proxy_number, detail_id,
           struct_pack(first_name, last_name, address1, address2, city, state_code, postal_code, country_code) AS profile
    FROM feed_detail WHERE proxy_number IS NOT NULL
), marked AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY proxy_number ORDER BY detail_id) AS changed
    FROM records
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY proxy_number ORDER BY detail_id))::BIGINT AS version_no FROM marked
), versions AS (
    SELECT proxy_number, version_no, min(detail_id) AS from_detail_id, count(*) AS record_count,
           first(profile) AS profile
    FROM numbered GROUP BY proxy_number, version_no
)
SELECT proxy_number, version_no, from_detail_id,
       lead(from_detail_id) OVER (PARTITION BY proxy_number ORDER BY version_no) AS to_detail_id,
       record_count, profile.*
FROM versions
