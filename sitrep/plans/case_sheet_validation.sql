-- Case-sheet rows breaking consistency rules.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
l AS (
    SELECT *, lag(numtotal) OVER w AS prev_total, lag(numdeaths) OVER w AS prev_deaths
    FROM c WINDOW w AS (PARTITION BY prname ORDER BY date)
),
span AS (SELECT prname, datediff('day', min(date), max(date)) + 1 - count(*) AS missing FROM c GROUP BY prname),
t AS (
    SELECT
        (SELECT count(*) FROM case_counts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_counts)) AS repeated_row,
        count(*) FILTER (WHERE numtoday < 0) AS negative_new_cases,
        count(*) FILTER (WHERE numdeathstoday < 0) AS negative_new_deaths,
        count(*) FILTER (WHERE numtotal <> prev_total + numtoday) AS total_break,
        count(*) FILTER (WHERE numdeaths <> prev_deaths + numdeathstoday) AS deaths_break,
        count(*) FILTER (WHERE numactive <> numtotal - numrecover - numdeaths) AS active_mismatch,
        (SELECT coalesce(sum(missing), 0) FROM span) AS missing_day
    FROM l
)
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM t
UNPIVOT (failing_rows FOR rule IN (repeated_row, negative_new_cases, negative_new_deaths, total_break, deaths_break,
         active_mismatch, missing_day))
