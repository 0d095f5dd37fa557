-- Sunday-to-Saturday weekly new cases and deaths per jurisdiction with a rate per 100,000.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
w AS (
    SELECT prname, date - CAST(dayofweek(date) AS INTEGER) AS week_start, count(*) AS days_reported,
           CAST(sum(numtoday) AS BIGINT) AS week_cases, CAST(sum(numdeathstoday) AS BIGINT) AS week_deaths
    FROM c GROUP BY 1, 2
)
SELECT w.prname, w.week_start,
       strftime(w.week_start, '%b') || ' ' || CAST(day(w.week_start) AS VARCHAR) || '-' || CAST(day(w.week_start + 6) AS VARCHAR) AS Week,
       w.days_reported, w.week_cases, w.week_deaths,
       round_even(w.week_cases::DOUBLE / nullif(p.population, 0) * 100000, 1) AS cases_per_100k
FROM w LEFT JOIN population p ON p.jurisdiction = w.prname
