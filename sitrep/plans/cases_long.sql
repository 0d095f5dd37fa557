-- Case sheet reshaped to one row per jurisdiction, date and measure.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL)
SELECT prname, date, 'numtotal' AS measure, numtotal AS value FROM c
UNION ALL SELECT prname, date, 'numrecover', numrecover FROM c
UNION ALL SELECT prname, date, 'numdeaths', numdeaths FROM c
UNION ALL SELECT prname, date, 'numtoday', numtoday FROM c
UNION ALL SELECT prname, date, 'numdeathstoday', numdeathstoday FROM c
UNION ALL SELECT prname, date, 'numactive', numactive FROM c
