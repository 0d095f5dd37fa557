-- Share of each jurisdiction's latest total deaths that occurred in long-term care.
WITH c AS (SELECT DISTINCT * FROM case_counts WHERE prname IS NOT NULL AND date IS NOT NULL),
l AS (SELECT * FROM c WHERE date = (SELECT max(date) FROM case_counts)),
coded AS (
    SELECT l.prname, coalesce(r.code, l.prname) AS code, l.numdeaths
    FROM l LEFT JOIN jurisdiction_codes r ON r.jurisdiction = l.prname
)
SELECT coded.prname, coded.code, coded.numdeaths, f.deaths_in_ltc,
       f.deaths_in_ltc::DOUBLE / nullif(coded.numdeaths, 0) AS ltc_share
FROM coded LEFT JOIN facility_deaths f ON f.code = coded.code
