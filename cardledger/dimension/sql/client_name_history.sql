WITH daily AS (
    SELECT client_id, work_date, max(client_name) AS client_name
    FROM (${daily_records}) WHERE client_id IS NOT NULL GROUP BY client_id, work_date
), starts AS (
    SELECT * FROM daily
    WINDOW days AS (PARTITION BY client_id ORDER BY work_date)
    QUALIFY row_number() OVER days = 1 OR client_name IS DISTINCT FROM lag(client_name) OVER days
)
SELECT client_id, row_number() OVER days AS version_no, client_name,
       work_date AS valid_from, lead(work_date) OVER days AS valid_to
FROM starts
WINDOW days AS (PARTITION BY client_id ORDER BY work_date)
