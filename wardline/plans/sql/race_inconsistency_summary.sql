-- Share of admitted patients with conflicting race texts.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH k AS (SELECT subject_id, count(DISTINCT race) AS d FROM admissions GROUP BY subject_id)
SELECT CAST(count(*) AS BIGINT) AS total_patients, CAST(count(*) FILTER (WHERE d >= 2) AS BIGINT) AS inconsistent_patients,
       count(*) FILTER (WHERE d >= 2) / count(*) AS inconsistent_share
FROM k
