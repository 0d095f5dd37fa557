-- Daily lab positives beside daily new cases per jurisdiction and date.
WITH u AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
ing AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY report_date) = 1),
lab AS (
    SELECT jurisdiction, report_day AS date, CAST(sum(tests_performed) AS BIGINT) AS lab_tests,
           CAST(sum(coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT))) AS BIGINT) AS lab_positives
    FROM ing GROUP BY 1, 2
),
cs AS (SELECT DISTINCT prname, date, numtoday FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL)
SELECT coalesce(lab.jurisdiction, cs.prname) AS jurisdiction, coalesce(lab.date, cs.date) AS date,
       lab.lab_tests, lab.lab_positives, cs.numtoday AS case_new, lab.lab_positives - cs.numtoday AS difference
FROM lab FULL OUTER JOIN cs ON cs.prname = lab.jurisdiction AND cs.date = lab.date
