-- Sunday-to-Saturday week of every observed report date with labels and status.
WITH dts AS (
    SELECT DISTINCT CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS d
    FROM lab_submissions
    WHERE jurisdiction IS NOT NULL AND try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') IS NOT NULL
),
c AS (
    SELECT d, d - CAST(dayofweek(d) AS INTEGER) AS ws FROM dts
),
c2 AS (
    SELECT d AS date, ws AS week_start, ws + 6 AS week_end,
           strftime(ws, '%b') || ' ' || CAST(day(ws) AS VARCHAR) || '-' || CAST(day(ws + 6) AS VARCHAR) AS week_label,
           strftime(ws - 7, '%b') || ' ' || CAST(day(ws - 7) AS VARCHAR) || '-' || CAST(day(ws - 1) AS VARCHAR) AS previous_label,
           ws < (SELECT max(ws) FROM c) AS complete_week
    FROM c
)
SELECT *, CASE WHEN date + 7 <= (SELECT max(date) FROM c2 WHERE complete_week) THEN 'No' ELSE 'Yes' END AS current_week
FROM c2
