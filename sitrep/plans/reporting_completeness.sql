-- How completely and how recently each jurisdiction reports, counted in feed dates.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
fd AS (SELECT report_day AS date, row_number() OVER (ORDER BY report_day) AS no FROM (SELECT DISTINCT report_day FROM ok)),
dayj AS (
    SELECT jurisdiction, report_day AS date, count(*) AS n, count(tests_performed) = 0 AS all_null
    FROM ok GROUP BY 1, 2
),
e AS (
    SELECT jurisdiction, min(date) AS first_date, max(date) AS last_date, CAST(sum(n) AS BIGINT) AS rows,
           count(*) AS days_reported, CAST(sum(CASE WHEN all_null THEN 1 ELSE 0 END) AS BIGINT) AS days_null_tests
    FROM dayj GROUP BY jurisdiction
)
SELECT e.jurisdiction, e.first_date, e.last_date, e.rows, e.days_reported,
       CAST(l.no - f.no + 1 - e.days_reported AS BIGINT) AS missing_days,
       CAST((SELECT max(no) FROM fd) - l.no AS BIGINT) AS trailing_gap,
       e.days_null_tests
FROM e JOIN fd f ON f.date = e.first_date JOIN fd l ON l.date = e.last_date
