-- New cases of each jurisdiction-day against its rows dated nine to three days before.
WITH c AS (SELECT DISTINCT prname, date, numtoday FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
b AS (
    SELECT c.prname, c.date, c.numtoday, CAST(count(p.date) AS INTEGER) AS baseline_days,
           sum(p.numtoday) / 7 AS m, sqrt((7 * sum(p.numtoday * p.numtoday) - sum(p.numtoday) * sum(p.numtoday)) / 42) AS s
    FROM c LEFT JOIN c p ON p.prname = c.prname AND p.date BETWEEN c.date - 9 AND c.date - 3
    GROUP BY c.prname, c.date, c.numtoday
)
SELECT prname, date, numtoday, baseline_days,
       CASE WHEN baseline_days = 7 THEN m END AS baseline_mean,
       CASE WHEN baseline_days = 7 THEN m + 3 * s END AS threshold,
       CASE WHEN baseline_days = 7 THEN numtoday > m + 3 * s + 0.000001 END AS alert
FROM b
