-- All-time strict totals per jurisdiction of the unclamped feed.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
r AS (
    SELECT jurisdiction, report_day, tests_performed AS t,
           coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)) AS p
    FROM ok
),
a AS (
    SELECT jurisdiction, count(*) AS rows, count(DISTINCT report_day) AS days,
           CASE WHEN count(t) = count(*) THEN CAST(sum(t) AS BIGINT) END AS tests,
           CASE WHEN count(p) = count(*) THEN CAST(sum(p) AS BIGINT) END AS positives,
           CASE WHEN count(t - p) = count(*) THEN CAST(sum(t - p) AS BIGINT) END AS negatives,
           CAST(sum(t) AS BIGINT) AS known_tests
    FROM r GROUP BY jurisdiction
)
SELECT *, round_even(positives::DOUBLE / nullif(tests, 0), 4) AS positivity FROM a
