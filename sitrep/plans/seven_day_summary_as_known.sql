-- Seven-day summary for run date 2022-06-15 from submissions updated before it, beside the final figures.
WITH u AS (
    SELECT jurisdiction, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS report_day,
           CAST(try_strptime(substr(latest_update_date, 1, 10), '%Y-%m-%d') AS DATE) AS update_day,
           tests_performed AS t,
           coalesce(positive_test_results,
                    CAST(round_even(tests_performed * percent_positive_test_results / 100.0::DOUBLE, 0) AS BIGINT)) AS p
    FROM lab_submissions
),
ok AS (SELECT * FROM u WHERE jurisdiction IS NOT NULL AND report_day IS NOT NULL),
known_rows AS (
    SELECT jurisdiction, t, p FROM ok
    WHERE report_day BETWEEN DATE '2022-06-15' - 8 AND DATE '2022-06-15' - 2
      AND update_day < DATE '2022-06-15'
),
known_ent AS (
    SELECT jurisdiction, count(*) AS n_rows,
           CASE WHEN count(t) = count(*) THEN CAST(sum(t) AS BIGINT) END AS tt,
           CASE WHEN count(p) = count(*) THEN CAST(sum(p) AS BIGINT) END AS pp,
           CASE WHEN count(t - p) = count(*) THEN CAST(sum(t - p) AS BIGINT) END AS nn
    FROM known_rows GROUP BY jurisdiction
),
known_m AS (
    SELECT jurisdiction, tt, pp, nn, round_even(pp::DOUBLE / nullif(tt, 0), 4) AS pct,
           round_even(nn::DOUBLE / nullif(pp, 0), 4) AS negpos, round_even(tt::DOUBLE / n_rows, 4) AS avg
    FROM known_ent
),
known_tot AS (
    SELECT CASE WHEN count(tt) = count(*) THEN CAST(coalesce(sum(tt), 0) AS BIGINT) END AS tt,
           CASE WHEN count(pp) = count(*) THEN CAST(coalesce(sum(pp), 0) AS BIGINT) END AS pp,
           CASE WHEN count(nn) = count(*) THEN CAST(coalesce(sum(nn), 0) AS BIGINT) END AS nn,
           CASE WHEN count(avg) = count(*) THEN coalesce(sum(avg), 0) END AS avg
    FROM known_m
),
known AS (
    SELECT e.jurisdiction AS Jurisdiction, pop.population AS Population, e.tt AS Total_tests_week,
           e.pp AS Total_pos_week, e.pct AS Percent_pos_week, e.negpos AS Num_neg_per_pos,
           e.avg AS Avg_tests_per_day, round_even(e.avg / nullif(pop.population, 0) * 1000, 4) AS Avg_tests_per_1000pop
    FROM known_m e LEFT JOIN population pop ON pop.jurisdiction = e.jurisdiction
    UNION ALL
    SELECT 'Canada', pop.population, t.tt, t.pp, t.pp::DOUBLE / nullif(t.tt, 0), t.nn::DOUBLE / nullif(t.pp, 0),
           t.avg, t.avg / nullif(pop.population, 0) * 1000
    FROM known_tot t LEFT JOIN population pop ON pop.jurisdiction = 'Canada'
),
final_rows AS (
    SELECT jurisdiction, t, p FROM ok
    WHERE report_day BETWEEN DATE '2022-06-15' - 8 AND DATE '2022-06-15' - 2
),
final_ent AS (
    SELECT jurisdiction, count(*) AS n_rows,
           CASE WHEN count(t) = count(*) THEN CAST(sum(t) AS BIGINT) END AS tt,
           CASE WHEN count(p) = count(*) THEN CAST(sum(p) AS BIGINT) END AS pp,
           CASE WHEN count(t - p) = count(*) THEN CAST(sum(t - p) AS BIGINT) END AS nn
    FROM final_rows GROUP BY jurisdiction
),
final_m AS (
    SELECT jurisdiction, tt, pp, nn, round_even(pp::DOUBLE / nullif(tt, 0), 4) AS pct,
           round_even(nn::DOUBLE / nullif(pp, 0), 4) AS negpos, round_even(tt::DOUBLE / n_rows, 4) AS avg
    FROM final_ent
),
final_tot AS (
    SELECT CASE WHEN count(tt) = count(*) THEN CAST(coalesce(sum(tt), 0) AS BIGINT) END AS tt,
           CASE WHEN count(pp) = count(*) THEN CAST(coalesce(sum(pp), 0) AS BIGINT) END AS pp,
           CASE WHEN count(nn) = count(*) THEN CAST(coalesce(sum(nn), 0) AS BIGINT) END AS nn,
           CASE WHEN count(avg) = count(*) THEN coalesce(sum(avg), 0) END AS avg
    FROM final_m
),
final AS (
    SELECT e.jurisdiction AS Jurisdiction, pop.population AS Population, e.tt AS Total_tests_week,
           e.pp AS Total_pos_week, e.pct AS Percent_pos_week, e.negpos AS Num_neg_per_pos,
           e.avg AS Avg_tests_per_day, round_even(e.avg / nullif(pop.population, 0) * 1000, 4) AS Avg_tests_per_1000pop
    FROM final_m e LEFT JOIN population pop ON pop.jurisdiction = e.jurisdiction
    UNION ALL
    SELECT 'Canada', pop.population, t.tt, t.pp, t.pp::DOUBLE / nullif(t.tt, 0), t.nn::DOUBLE / nullif(t.pp, 0),
           t.avg, t.avg / nullif(pop.population, 0) * 1000
    FROM final_tot t LEFT JOIN population pop ON pop.jurisdiction = 'Canada'
)
SELECT coalesce(k.Jurisdiction, f.Jurisdiction) AS Jurisdiction, k.Population, k.Total_tests_week, k.Total_pos_week,
       k.Percent_pos_week, k.Num_neg_per_pos, k.Avg_tests_per_day, k.Avg_tests_per_1000pop,
       f.Total_tests_week AS final_tests, f.Total_pos_week AS final_pos
FROM known k FULL OUTER JOIN final f ON f.Jurisdiction = k.Jurisdiction
