-- Each week's change in national positivity, split into own effects and mix effects per jurisdiction.
WITH ok AS (
    SELECT *, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS date
    FROM lab_submissions
    WHERE jurisdiction IS NOT NULL AND try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY report_date) = 1
),
known AS (
    SELECT jurisdiction, date, greatest(tests_performed, 0) AS t,
           greatest(coalesce(positive_test_results,
                             CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)), 0) AS p,
           coalesce(positive_test_results, tests_performed * percent_positive_test_results) AS p_known
    FROM ok WHERE tests_performed IS NOT NULL
),
weeks AS (
    SELECT jurisdiction, date - CAST(dayofweek(date) AS INTEGER) AS w, sum(t)::DOUBLE AS t, sum(p)::DOUBLE AS p
    FROM known WHERE p_known IS NOT NULL GROUP BY 1, 2 HAVING sum(t) > 0
),
done AS (
    SELECT * FROM weeks
    WHERE w < (SELECT max(date) - CAST(dayofweek(max(date)) AS INTEGER) FROM known WHERE p_known IS NOT NULL)
),
nation AS (SELECT w, sum(t) AS t, sum(p) AS p FROM done GROUP BY w),
both_weeks AS (
    SELECT a.w, a.t AS t1, a.p / a.t AS n1, b.t AS t0, b.p / b.t AS n0 FROM nation a JOIN nation b ON b.w = a.w - 7
),
named AS (SELECT DISTINCT n.w, d.jurisdiction FROM both_weeks n JOIN done d ON d.w = n.w OR d.w = n.w - 7),
split AS (
    SELECT k.w, k.jurisdiction, n1 - n0 AS change, coalesce(a.t / t1, 0) AS s1, coalesce(b.t / t0, 0) AS s0,
           coalesce(a.p / a.t, b.p / b.t) AS r1, coalesce(b.p / b.t, a.p / a.t) AS r0, (n1 + n0) / 2 AS n
    FROM named k JOIN both_weeks n ON n.w = k.w
    LEFT JOIN done a ON a.jurisdiction = k.jurisdiction AND a.w = k.w
    LEFT JOIN done b ON b.jurisdiction = k.jurisdiction AND b.w = k.w - 7
)
SELECT w AS week_start, jurisdiction,
       strftime(w, '%b') || ' ' || day(w)::VARCHAR || '-' || day(w + 6)::VARCHAR AS this_week,
       strftime(w - 7, '%b') || ' ' || day(w - 7)::VARCHAR || '-' || day(w - 1)::VARCHAR AS last_week,
       (r1 - r0) * (s1 + s0) / 2 AS own_effect, (s1 - s0) * ((r1 + r0) / 2 - n) AS mix_effect, change AS national_change
FROM split
