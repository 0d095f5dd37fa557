-- Each jurisdiction's rows on its own seven latest dates.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY prname ORDER BY date DESC) AS INTEGER) AS rank FROM c)
SELECT prname, date, rank, pruid, "update", numtotal, numrecover, numdeaths, numtoday, numdeathstoday, numactive
FROM r WHERE rank <= 7
