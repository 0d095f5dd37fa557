-- Case sheet completed to every day from each jurisdiction's first date to the sheet's last.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
spans AS (
    SELECT prname, min(date) AS first_date, arg_max(pruid, date) AS pruid FROM c GROUP BY prname
),
days AS (
    SELECT s.prname, s.pruid, CAST(g.d AS DATE) AS date
    FROM spans s, generate_series(s.first_date, (SELECT max(date) FROM case_counts), INTERVAL 1 DAY) AS g(d)
),
j AS (
    SELECT d.prname, d.date, d.pruid, c.prname IS NULL AS filled, c.numtoday, c.numdeathstoday,
           c.numtotal, c.numrecover, c.numdeaths, c.numactive,
           count(c.prname) OVER (PARTITION BY d.prname ORDER BY d.date ROWS UNBOUNDED PRECEDING) AS grp
    FROM days d LEFT JOIN c ON c.prname = d.prname AND c.date = d.date
)
SELECT prname, date, pruid, filled,
       first_value(numtotal) OVER g AS numtotal,
       first_value(numrecover) OVER g AS numrecover,
       first_value(numdeaths) OVER g AS numdeaths,
       CASE WHEN filled THEN 0 ELSE numtoday END AS numtoday,
       CASE WHEN filled THEN 0 ELSE numdeathstoday END AS numdeathstoday,
       first_value(numactive) OVER g AS numactive
FROM j
WINDOW g AS (PARTITION BY prname, grp ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
