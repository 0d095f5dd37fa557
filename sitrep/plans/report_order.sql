-- Display order of every jurisdiction in the code registry or the case sheet, the national total last.
WITH names AS (
    SELECT jurisdiction AS name FROM jurisdiction_codes WHERE jurisdiction IS NOT NULL
    UNION
    SELECT prname FROM case_counts WHERE prname IS NOT NULL
),
r AS (
    SELECT n.name, coalesce(j.code, n.name) AS code, j.display_order
    FROM names n LEFT JOIN jurisdiction_codes j ON j.jurisdiction = n.name
)
SELECT name, code, display_order,
       CAST(row_number() OVER (ORDER BY name = 'Canada', display_order NULLS LAST, name) AS INTEGER) AS row_order,
       CASE WHEN name = 'Canada' THEN 'Total' ELSE name END AS display_label
FROM r
