-- Cumulative percent positive and tests per 1,000 people per jurisdiction and date of the daily panel.
WITH day AS (
    SELECT Jurisdiction, Date, max(cum_tests_performed) AS cum_tests_performed,
           max(cum_positive_tests) AS cum_positive_tests
    FROM (WITH u AS (
    SELECT jurisdiction AS j, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS d,
           report_date AS rt, tests_performed AS t0, positive_test_results AS p0,
           percent_positive_test_results AS pct0
    FROM lab_submissions
),
r0 AS (
    SELECT j, d, rt, t0, pct0,
           coalesce(p0, CAST(round_even(t0 * pct0 / 100.0::DOUBLE, 0) AS BIGINT)) AS p1
    FROM u WHERE j IS NOT NULL AND d IS NOT NULL
),
r1 AS (
    SELECT *, coalesce(pct0, round_even(p1::DOUBLE / nullif(t0, 0) * 100, 3)) AS pct1 FROM r0
),
r AS (
    SELECT j, d, rt,
           CASE WHEN t0 < 0 THEN 0 ELSE t0 END AS t,
           CASE WHEN p1 < 0 THEN 0 ELSE p1 END AS p,
           CASE WHEN t0 < 0 OR p1 < 0 THEN 0.0::DOUBLE WHEN NOT (t0 < 0 OR p1 < 0) THEN pct1 END AS pct
    FROM r1
),
dates AS (SELECT DISTINCT d FROM r),
ents AS (SELECT DISTINCT j FROM r),
gaps AS (
    SELECT e.j, x.d FROM ents e CROSS JOIN dates x
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.j = e.j AND r.d = x.d)
),
g AS (
    SELECT j, d, rt, t, p, pct FROM r
    UNION ALL
    SELECT j, d, NULL, NULL, NULL, NULL FROM gaps
),
acc AS (
    SELECT *,
           CAST(sum(coalesce(t, 0)) OVER w AS BIGINT) AS ct,
           CAST(sum(coalesce(p, 0)) OVER w AS BIGINT) AS cp
    FROM g
    WINDOW w AS (PARTITION BY j ORDER BY d, rt NULLS FIRST, t NULLS FIRST, p NULLS FIRST, pct NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
z AS (
    SELECT j AS Jurisdiction, d AS Date,
           CASE WHEN t IS NULL THEN 0 ELSE t END AS tests_performed,
           CASE WHEN t IS NULL THEN 0 ELSE p END AS positive_tests,
           CASE WHEN t IS NULL THEN 0.0::DOUBLE ELSE pct END AS percent_positive,
           ct AS cum_tests_performed, cp AS cum_positive_tests,
           CASE WHEN t IS NULL THEN 1 END AS value_carried_forward
    FROM acc
),
seed AS (
    SELECT 'Repatriated' AS Jurisdiction, DATE '2020-01-01' AS Date, 76::BIGINT AS tests_performed,
           13::BIGINT AS positive_tests, 17.105::DOUBLE AS percent_positive, 76::BIGINT AS cum_tests_performed,
           13::BIGINT AS cum_positive_tests, NULL::INTEGER AS value_carried_forward
    UNION ALL
    SELECT 'Repatriated', d, 0, 0, 0.0::DOUBLE, 76, 13, 1 FROM dates WHERE d <> DATE '2020-01-01'
),
allp AS (SELECT * FROM z UNION ALL SELECT * FROM seed)
SELECT * FROM allp
UNION ALL
SELECT 'Canada', Date,
       CASE WHEN count(tests_performed) = count(*) THEN CAST(sum(tests_performed) AS BIGINT) END,
       CASE WHEN count(positive_tests) = count(*) THEN CAST(sum(positive_tests) AS BIGINT) END,
       round_even(CASE WHEN count(positive_tests) = count(*) THEN sum(positive_tests) END::DOUBLE
                  / nullif(CASE WHEN count(tests_performed) = count(*) THEN sum(tests_performed) END, 0) * 100, 3),
       CASE WHEN count(cum_tests_performed) = count(*) THEN CAST(sum(cum_tests_performed) AS BIGINT) END,
       CASE WHEN count(cum_positive_tests) = count(*) THEN CAST(sum(cum_positive_tests) AS BIGINT) END,
       NULL::INTEGER
FROM allp GROUP BY Date
) panel
    GROUP BY Jurisdiction, Date
)
SELECT d.Jurisdiction, d.Date, d.cum_tests_performed, d.cum_positive_tests, p.population AS Population,
       d.cum_positive_tests::DOUBLE / nullif(d.cum_tests_performed, 0) AS cum_percent_positive,
       round_even(d.cum_tests_performed::DOUBLE / nullif(p.population, 0) * 1000, 0) AS tests_per_1000
FROM day d LEFT JOIN population p ON p.jurisdiction = d.Jurisdiction
