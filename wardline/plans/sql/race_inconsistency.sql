-- Admissions of patients with two or more distinct race texts.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH k AS (SELECT subject_id, count(DISTINCT race) AS d FROM admissions GROUP BY subject_id HAVING count(DISTINCT race) >= 2)
SELECT a.subject_id, a.hadm_id, a.race, CAST(k.d AS BIGINT) AS distinct_races
FROM admissions a JOIN k ON a.subject_id = k.subject_id
