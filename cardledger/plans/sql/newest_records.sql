-- The newest feed record of each proxy number.
SELECT DISTINCT *
FROM feed_detail
WHERE proxy_number IS NOT NULL
QUALIFY detail_id = max(detail_id) OVER (PARTITION BY proxy_number)
