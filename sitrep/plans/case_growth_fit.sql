-- Least-squares growth of ln(new cases + 1) over each jurisdiction's fourteen latest days.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
top AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY prname ORDER BY date DESC) <= 14),
k AS (
    SELECT prname, date, numtoday IS NOT NULL AND numtoday >= 0 AS keep, numtoday FROM top
),
pts AS (
    SELECT prname,
           CASE WHEN keep THEN CAST(date - min(CASE WHEN keep THEN date END) OVER (PARTITION BY prname) AS DOUBLE) END AS x,
           CASE WHEN keep THEN ln(numtoday + 1) END AS y
    FROM k
),
fit AS (
    SELECT prname, count(x) AS points, var_pop(x) AS vx, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM pts GROUP BY prname
)
SELECT prname, points,
       CASE WHEN points >= 3 AND vx > 0 THEN b END AS growth_rate,
       CASE WHEN points >= 3 AND vx > 0 THEN a END AS intercept,
       CASE WHEN points >= 3 AND vx > 0 AND b > 0 THEN ln(2) / b END AS doubling_days
FROM fit
