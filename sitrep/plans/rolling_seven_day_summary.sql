-- Seven-day summary for every run date from the first report date + 2 to the last + 8.
WITH u AS (
    SELECT jurisdiction, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day,
           tests_performed AS t,
           coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)) AS p
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
runs AS (
    SELECT CAST(g.d AS DATE) AS as_of
    FROM (SELECT min(report_day) AS lo, max(report_day) AS hi FROM ok) b,
         generate_series(b.lo + 2, b.hi + 8, INTERVAL 1 DAY) AS g(d)
),
rows AS (
    SELECT r.as_of, o.jurisdiction, o.t, o.p
    FROM runs r JOIN ok o ON o.report_day BETWEEN r.as_of - 8 AND r.as_of - 2
),
ent AS (
    SELECT as_of, jurisdiction, count(*) AS n_rows,
           CASE WHEN count(t) = count(*) THEN CAST(sum(t) AS BIGINT) END AS tt,
           CASE WHEN count(p) = count(*) THEN CAST(sum(p) AS BIGINT) END AS pp,
           CASE WHEN count(t - p) = count(*) THEN CAST(sum(t - p) AS BIGINT) END AS nn
    FROM rows GROUP BY as_of, jurisdiction
),
ent_m AS (
    SELECT as_of, jurisdiction, tt, pp, nn,
           round_even(pp::DOUBLE / nullif(tt, 0), 4) AS pct,
           round_even(nn::DOUBLE / nullif(pp, 0), 4) AS negpos,
           round_even(tt::DOUBLE / n_rows, 4) AS avg
    FROM ent
),
tot AS (
    SELECT r.as_of,
           CASE WHEN count(e.tt) = count(e.jurisdiction) THEN CAST(coalesce(sum(e.tt), 0) AS BIGINT) END AS tt,
           CASE WHEN count(e.pp) = count(e.jurisdiction) THEN CAST(coalesce(sum(e.pp), 0) AS BIGINT) END AS pp,
           CASE WHEN count(e.nn) = count(e.jurisdiction) THEN CAST(coalesce(sum(e.nn), 0) AS BIGINT) END AS nn,
           CASE WHEN count(e.avg) = count(e.jurisdiction) THEN coalesce(sum(e.avg), 0) END AS avg
    FROM runs r LEFT JOIN ent_m e ON e.as_of = r.as_of
    GROUP BY r.as_of
)
SELECT e.as_of, e.jurisdiction AS Jurisdiction, pop.population AS Population, e.tt AS Total_tests_week,
       e.pp AS Total_pos_week, e.pct AS Percent_pos_week, e.negpos AS Num_neg_per_pos,
       e.avg AS Avg_tests_per_day,
       round_even(e.avg / nullif(pop.population, 0) * 1000, 4) AS Avg_tests_per_1000pop
FROM ent_m e LEFT JOIN population pop ON pop.jurisdiction = e.jurisdiction
UNION ALL
SELECT t.as_of, 'Canada', pop.population, t.tt, t.pp, t.pp::DOUBLE / nullif(t.tt, 0), t.nn::DOUBLE / nullif(t.pp, 0),
       t.avg, t.avg / nullif(pop.population, 0) * 1000
FROM tot t LEFT JOIN population pop ON pop.jurisdiction = 'Canada'
