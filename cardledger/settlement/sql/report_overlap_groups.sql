WITH RECURSIVE live AS (
    SELECT report_id FROM report_defs WHERE is_active AND NOT is_deleted
), listings AS (
    SELECT report_id, min(report_id) OVER client AS first_report, count(*) OVER client AS reports
    FROM (${live_report_clients})
    WINDOW client AS (PARTITION BY client_id)
), links AS (
    SELECT report_id AS here, first_report AS there FROM listings UNION SELECT first_report, report_id FROM listings
), reached(origin, report_id) AS (
    SELECT report_id, report_id FROM live
    UNION
    SELECT origin, there FROM reached JOIN links ON here = report_id WHERE there > origin
), grouped AS (
    SELECT report_id, min(origin) AS group_id FROM reached GROUP BY report_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_reports,
       (SELECT count(*) FROM listings l WHERE l.report_id = g.report_id AND l.reports > 1) AS shared_clients
FROM grouped g
