-- Week-over-week change for every numbered week of every jurisdiction.
WITH u AS (
    SELECT jurisdiction AS j, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS d,
           tests_performed AS t,
           coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)) AS p
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE j IS NOT NULL AND d IS NOT NULL),
r AS (
    SELECT *, d - CAST(dayofweek(d) AS INTEGER) AS ws
    FROM ok
    WHERE d < (SELECT max(d) - CAST(dayofweek(max(d)) AS INTEGER) FROM ok)
),
e AS (
    SELECT j, ws, count(*) AS days_reported,
           CASE WHEN count(t) = count(*) THEN CAST(sum(t) AS BIGINT) END AS tt,
           CASE WHEN count(p) = count(*) THEN CAST(sum(p) AS BIGINT) END AS pp
    FROM r GROUP BY j, ws
),
em AS (
    SELECT j, ws, tt, pp, tt - pp AS nn, round_even(pp::DOUBLE / nullif(tt, 0), 4) AS pct,
           round_even(tt::DOUBLE / days_reported, 0) AS avg, days_reported
    FROM e
),
nat AS (
    SELECT 'Canada' AS j, ws,
           CASE WHEN count(tt) = count(*) THEN CAST(sum(tt) AS BIGINT) END AS tt,
           CASE WHEN count(pp) = count(*) THEN CAST(sum(pp) AS BIGINT) END AS pp,
           CASE WHEN count(nn) = count(*) THEN CAST(sum(nn) AS BIGINT) END AS nn,
           CAST(NULL AS DOUBLE) AS pct,
           CASE WHEN count(avg) = count(*) THEN sum(avg) END AS avg,
           CAST(sum(days_reported) AS BIGINT) AS days_reported
    FROM em GROUP BY ws
),
allw AS (
    SELECT * FROM em
    UNION ALL
    SELECT j, ws, tt, pp, nn, pp::DOUBLE / nullif(tt, 0), avg, days_reported FROM nat
),
kept AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY j ORDER BY ws) AS INTEGER) AS week_no
    FROM allw
    WHERE tt IS NOT NULL AND pp IS NOT NULL AND nn IS NOT NULL AND avg IS NOT NULL AND NOT (tt = 0 AND pp = 0)
),
weekly AS (
    SELECT week_no AS Week_no,
           strftime(ws, '%b') || ' ' || CAST(day(ws) AS VARCHAR) || '-' || CAST(day(ws + 6) AS VARCHAR) AS Week,
           ws AS week_start, j AS Jurisdiction, tt AS week_tests_performed, pp AS week_positive_tests,
           nn AS week_negative_tests, pct AS week_percent_positive, avg AS avg_tests_per_day,
           days_reported
    FROM kept
)
SELECT Jurisdiction, week_start, Week_no,
       lag(week_start) OVER w AS prev_week_start,
       (avg_tests_per_day - lag(avg_tests_per_day) OVER w) / nullif(lag(avg_tests_per_day) OVER w, 0) AS change_in_tests,
       (week_percent_positive - lag(week_percent_positive) OVER w) / nullif(lag(week_percent_positive) OVER w, 0) AS change_in_positivity
FROM weekly
WINDOW w AS (PARTITION BY Jurisdiction ORDER BY Week_no)
