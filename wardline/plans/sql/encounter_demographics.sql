-- Race, ethnicity and sex per admission of a known patient.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'race' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1)
SELECT CAST(a.hadm_id AS VARCHAR) AS hospitalization_id, CAST(a.subject_id AS VARCHAR) AS patient_id,
       m.category AS race_category, m.subcategory AS ethnicity_category,
       CASE p.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex_category
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
LEFT JOIN m ON a.race = m.source_code
