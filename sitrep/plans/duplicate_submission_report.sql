-- Jurisdiction-days with two or more usable submission rows.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL)
SELECT jurisdiction, report_day AS date, count(*) AS rows, count(DISTINCT submission_id) AS submissions,
       count(*) - count(DISTINCT submission_id) AS resent_rows, count(DISTINCT submitted_by) AS sites,
       CAST(sum(tests_performed) AS BIGINT) AS tests_sum
FROM ok GROUP BY 1, 2 HAVING count(*) >= 2
