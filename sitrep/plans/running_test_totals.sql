-- Cumulative clamped tests and positives per jurisdiction and report date.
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
d AS (
    SELECT jurisdiction, date, CAST(coalesce(sum(tests_clamped), 0) AS BIGINT) AS day_tests,
           CAST(coalesce(sum(positives_clamped), 0) AS BIGINT) AS day_positives
    FROM rep GROUP BY 1, 2
)
SELECT jurisdiction, date, day_tests, day_positives,
       CAST(sum(day_tests) OVER w AS BIGINT) AS cum_tests, CAST(sum(day_positives) OVER w AS BIGINT) AS cum_positives
FROM d WINDOW w AS (PARTITION BY jurisdiction ORDER BY date ROWS UNBOUNDED PRECEDING)
