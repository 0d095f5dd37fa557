-- Every reporting jurisdiction by every observed date with its number of usable reports.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
c AS (SELECT jurisdiction, report_day AS date, count(*) AS reports FROM ok GROUP BY 1, 2)
SELECT j.jurisdiction, d.date, coalesce(c.reports, 0) AS reports
FROM (SELECT DISTINCT jurisdiction FROM c) j CROSS JOIN (SELECT DISTINCT date FROM c) d
LEFT JOIN c ON c.jurisdiction = j.jurisdiction AND c.date = d.date
