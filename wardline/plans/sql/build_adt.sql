-- Transfer table: stays in a location with location category and UTC times.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'careunit' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1)
SELECT CAST(t.subject_id AS VARCHAR) AS patient_id, CAST(t.hadm_id AS VARCHAR) AS hospitalization_id,
       CAST(NULL AS VARCHAR) AS hospital_id, CASE WHEN t.intime IS NULL THEN NULL WHEN year(t.intime) > 2037 THEN t.intime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t.intime)) <> t.intime THEN date_trunc('day', t.intime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t.intime) + INTERVAL 1 HOUR) = t.intime OR timezone('America/New_York', timezone('America/New_York', t.intime) - INTERVAL 1 HOUR) = t.intime THEN NULL ELSE timezone('UTC', timezone('America/New_York', t.intime)) END AS in_dttm, CASE WHEN t.outtime IS NULL THEN NULL WHEN year(t.outtime) > 2037 THEN t.outtime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t.outtime)) <> t.outtime THEN date_trunc('day', t.outtime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t.outtime) + INTERVAL 1 HOUR) = t.outtime OR timezone('America/New_York', timezone('America/New_York', t.outtime) - INTERVAL 1 HOUR) = t.outtime THEN NULL ELSE timezone('UTC', timezone('America/New_York', t.outtime)) END AS out_dttm,
       t.careunit AS location_name, m.category AS location_category
FROM transfers t LEFT JOIN m ON t.careunit = m.source_code
WHERE t.hadm_id IS NOT NULL AND (t.careunit IS NULL OR t.careunit <> 'UNKNOWN')
