-- Runs of feed dates that a jurisdiction missed after its first report: gaps and islands on the full grid.
WITH ok AS (
    SELECT DISTINCT jurisdiction, CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS date
    FROM lab_submissions
    WHERE jurisdiction IS NOT NULL AND try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') IS NOT NULL
),
feed AS (SELECT date, row_number() OVER (ORDER BY date) AS no FROM (SELECT DISTINCT date FROM ok)),
firsts AS (SELECT jurisdiction, min(date) AS first_date FROM ok GROUP BY 1),
missed AS (
    SELECT f.jurisdiction, feed.date, feed.no
    FROM firsts f JOIN feed ON feed.date > f.first_date
    LEFT JOIN ok ON ok.jurisdiction = f.jurisdiction AND ok.date = feed.date
    WHERE ok.date IS NULL
),
runs AS (SELECT *, no - row_number() OVER (PARTITION BY jurisdiction ORDER BY no) AS run FROM missed),
outages AS (
    SELECT jurisdiction, min(date) AS start_date, max(date) AS end_date, count(*) AS missing_days FROM runs GROUP BY jurisdiction, run
)
SELECT o.*, (SELECT max(date) FROM ok WHERE ok.jurisdiction = o.jurisdiction AND ok.date < o.start_date) AS last_report,
       o.end_date = (SELECT max(date) FROM feed) AS ongoing
FROM outages o
