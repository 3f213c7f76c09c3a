-- Hospitalization table: one row per admission.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'discharge' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1)
SELECT CAST(a.subject_id AS VARCHAR) AS patient_id, CAST(a.hadm_id AS VARCHAR) AS hospitalization_id,
       CAST(NULL AS VARCHAR) AS hospitalization_joined_id, CASE WHEN a.admittime IS NULL THEN NULL WHEN year(a.admittime) > 2037 THEN a.admittime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', a.admittime)) <> a.admittime THEN date_trunc('day', a.admittime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', a.admittime) + INTERVAL 1 HOUR) = a.admittime OR timezone('America/New_York', timezone('America/New_York', a.admittime) - INTERVAL 1 HOUR) = a.admittime THEN NULL ELSE timezone('UTC', timezone('America/New_York', a.admittime)) END AS admission_dttm,
       CASE WHEN a.dischtime IS NULL THEN NULL WHEN year(a.dischtime) > 2037 THEN a.dischtime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', a.dischtime)) <> a.dischtime THEN date_trunc('day', a.dischtime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', a.dischtime) + INTERVAL 1 HOUR) = a.dischtime OR timezone('America/New_York', timezone('America/New_York', a.dischtime) - INTERVAL 1 HOUR) = a.dischtime THEN NULL ELSE timezone('UTC', timezone('America/New_York', a.dischtime)) END AS discharge_dttm,
       CAST(p.anchor_age + year(a.admittime) - p.anchor_year AS BIGINT) AS age_at_admission,
       a.admission_type AS admission_type_name, CAST(NULL AS VARCHAR) AS admission_type_category,
       a.discharge_location AS discharge_name,
       CASE WHEN a.discharge_location IS NULL THEN 'Missing' ELSE m.category END AS discharge_category,
       CAST(NULL AS VARCHAR) AS zipcode_nine_digit, CAST(NULL AS VARCHAR) AS zipcode_five_digit,
       CAST(NULL AS VARCHAR) AS census_block_code, CAST(NULL AS VARCHAR) AS census_block_group_code,
       CAST(NULL AS VARCHAR) AS census_tract, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS county_code
FROM admissions a
LEFT JOIN patients p ON a.subject_id = p.subject_id
LEFT JOIN m ON a.discharge_location = m.source_code
