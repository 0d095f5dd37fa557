-- Sunday-to-Saturday totals per jurisdiction and testing site, resends counted once.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
ing AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY report_date) = 1),
r AS (
    SELECT jurisdiction, submitted_by, report_day, report_day - CAST(dayofweek(report_day) AS INTEGER) AS week_start,
           tests_performed AS t,
           coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)) AS p
    FROM ing
),
s AS (
    SELECT jurisdiction, submitted_by, week_start, count(*) AS submissions, count(DISTINCT report_day) AS days_reported,
           CAST(sum(t) AS BIGINT) AS tests, CAST(sum(p) AS BIGINT) AS positives
    FROM r GROUP BY 1, 2, 3
)
SELECT jurisdiction, submitted_by, week_start,
       strftime(week_start, '%b') || ' ' || CAST(day(week_start) AS VARCHAR) || '-' || CAST(day(week_start + 6) AS VARCHAR) AS Week,
       submissions, days_reported, tests, positives, round_even(positives::DOUBLE / nullif(tests, 0), 4) AS positivity
FROM s
