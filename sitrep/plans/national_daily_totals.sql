-- National daily tests, positives and percent positive from the repaired submissions.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
ing AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY report_date) = 1),
imp AS (
    SELECT submission_id, jurisdiction, report_day AS date, tests_performed AS t, percent_positive_test_results AS pct,
           coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)) AS p
    FROM ing
),
rep AS (
    SELECT submission_id, jurisdiction, date, p AS positives_imputed,
           coalesce(pct, round_even(p::DOUBLE / nullif(t, 0) * 100, 3)) AS percent_imputed,
           CASE WHEN t < 0 THEN 0 ELSE t END AS tests_clamped,
           CASE WHEN p < 0 THEN 0 ELSE p END AS positives_clamped,
           CASE WHEN t < 0 OR p < 0 THEN 0.0::DOUBLE
                WHEN NOT (t < 0 OR p < 0) THEN coalesce(pct, round_even(p::DOUBLE / nullif(t, 0) * 100, 3)) END AS percent_clamped
    FROM imp
),
n AS (
    SELECT date, count(DISTINCT jurisdiction) AS jurisdictions,
           CASE WHEN count(tests_clamped) = count(*) THEN CAST(sum(tests_clamped) AS BIGINT) END AS tests,
           CASE WHEN count(positives_clamped) = count(*) THEN CAST(sum(positives_clamped) AS BIGINT) END AS positives
    FROM rep GROUP BY date
)
SELECT date, jurisdictions, tests, positives, round_even(positives::DOUBLE / nullif(tests, 0) * 100, 3) AS percent_positive
FROM n
