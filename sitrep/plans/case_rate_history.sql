-- New cases and deaths per 100,000 for every jurisdiction and day.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL)
SELECT c.prname, c.date, c.numtoday, c.numdeathstoday, p.population AS Population,
       round_even(c.numtoday::DOUBLE / nullif(p.population, 0) * 100000, 1) AS caseper,
       round_even(c.numdeathstoday::DOUBLE / nullif(p.population, 0) * 100000, 1) AS deathper
FROM c LEFT JOIN population p ON p.jurisdiction = c.prname
