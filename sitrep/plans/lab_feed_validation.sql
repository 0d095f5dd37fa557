-- Rows of the raw lab feed breaking each data-quality rule.
WITH r AS (
    SELECT *, try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS d FROM lab_submissions
),
c AS (
    SELECT
        count(*) FILTER (WHERE jurisdiction IS NULL) AS null_jurisdiction,
        count(*) FILTER (WHERE d IS NULL) AS bad_report_date,
        count(*) FILTER (WHERE tests_performed IS NULL) AS null_tests,
        count(*) FILTER (WHERE tests_performed < 0) AS negative_tests,
        count(*) FILTER (WHERE positive_test_results < 0) AS negative_positives,
        count(*) FILTER (WHERE positive_test_results IS NULL AND percent_positive_test_results IS NOT NULL) AS percent_only,
        count(*) FILTER (WHERE positive_test_results IS NULL AND percent_positive_test_results IS NULL) AS no_positives_or_percent,
        count(*) FILTER (WHERE percent_positive_test_results < 0 OR percent_positive_test_results > 100) AS percent_out_of_range,
        count(*) FILTER (WHERE positive_test_results > tests_performed) AS positives_exceed_tests,
        count(*) - count(DISTINCT submission_id) AS resent_row,
        count(*) FILTER (WHERE jurisdiction <> regexp_replace(jurisdiction, '^\s+|\s+$', '', 'g')) AS padded_jurisdiction
    FROM r
)
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM c
UNPIVOT (failing_rows FOR rule IN (null_jurisdiction, bad_report_date, null_tests, negative_tests, negative_positives,
         percent_only, no_positives_or_percent, percent_out_of_range, positives_exceed_tests, resent_row, padded_jurisdiction))
