-- Every jurisdiction name or code in any source, where it occurs, and whether it clashes after normalizing.
WITH s AS (
    SELECT jurisdiction AS name, 'lab' AS src FROM lab_submissions
    UNION SELECT prname, 'cases' FROM case_counts
    UNION SELECT jurisdiction, 'population' FROM population
    UNION SELECT jurisdiction, 'registry' FROM jurisdiction_codes
    UNION SELECT code, 'code' FROM jurisdiction_codes
    UNION SELECT code, 'facility' FROM facility_deaths
),
n AS (
    SELECT name,
           bool_or(src = 'lab') AS in_lab, bool_or(src = 'cases') AS in_cases,
           bool_or(src = 'population') AS in_population, bool_or(src = 'registry') AS in_registry,
           bool_or(src = 'code') AS as_code, bool_or(src = 'facility') AS in_facility,
           upper(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized
    FROM s WHERE name IS NOT NULL GROUP BY name
)
SELECT *, count(*) OVER (PARTITION BY normalized) > 1 AS clash FROM n
