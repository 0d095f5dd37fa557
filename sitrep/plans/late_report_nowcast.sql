-- National tests and positives of the 28 days before 2022-06-15, scaled up for late reports.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS day,
           CAST(try_strptime(substr(latest_update_date, 1, 10), '%Y-%m-%d') AS DATE) AS upd
    FROM lab_submissions
),
once AS (
    SELECT * FROM u WHERE jurisdiction IS NOT NULL AND day IS NOT NULL AND upd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY report_date) = 1
),
r AS (
    SELECT day, greatest(upd - day, 0) AS delay, upd < DATE '2022-06-15' AS known, greatest(tests_performed, 0) AS t,
           greatest(coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)), 0) AS p,
           tests_performed IS NULL AS no_t,
           positive_test_results IS NULL AND (tests_performed IS NULL OR percent_positive_test_results IS NULL) AS no_p
    FROM once
),
days AS (SELECT DATE '2022-06-15' - CAST(i AS INTEGER) AS date, i - 1 AS age FROM range(1, 29) t(i)),
sums AS (
    SELECT date, age,
           coalesce(sum(t) FILTER (known AND NOT no_t), 0) AS known_tests,
           coalesce(sum(p) FILTER (known AND NOT no_p), 0) AS known_positives,
           coalesce(sum(t) FILTER (NOT no_t), 0) AS final_tests,
           coalesce(sum(p) FILTER (NOT no_p), 0) AS final_positives
    FROM days LEFT JOIN r ON r.day = days.date GROUP BY date, age
),
share AS (
    SELECT age, CAST(sum(t) FILTER (delay <= age) AS DOUBLE) / nullif(sum(t), 0) AS completeness
    FROM days, r
    WHERE known AND NOT no_t AND day BETWEEN DATE '2022-06-15' - 180 AND DATE '2022-06-15' - 91 GROUP BY age
)
SELECT date, CAST(known_tests AS BIGINT) AS known_tests, CAST(known_positives AS BIGINT) AS known_positives, completeness,
       known_tests / nullif(completeness, 0) AS expected_tests, known_positives / nullif(completeness, 0) AS expected_positives,
       CAST(final_tests AS BIGINT) AS final_tests, CAST(final_positives AS BIGINT) AS final_positives
FROM sums LEFT JOIN share USING (age)
