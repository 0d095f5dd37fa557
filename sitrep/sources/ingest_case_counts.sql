-- The typed case table: one row per (prname, date).
SELECT DISTINCT pruid, prname, date, "update", numtotal, numrecover, numdeaths, numtoday, numdeathstoday, numactive
FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL
