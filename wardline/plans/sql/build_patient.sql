-- Patient table: sex, one race and ethnicity per patient across admissions, death time.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'race' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
adm AS (
  SELECT a.subject_id, a.race, a.admittime,
         CASE WHEN a.race IS NULL THEN 'Unknown' ELSE m.category END AS rc,
         CASE WHEN a.race IS NULL THEN 'Unknown' ELSE m.subcategory END AS ec
  FROM admissions a LEFT JOIN m ON a.race = m.source_code),
g AS (
  SELECT subject_id, race, count(*) AS n, max(admittime) AS latest, any_value(rc) AS rc, any_value(ec) AS ec
  FROM adm GROUP BY subject_id, race),
pick AS (
  SELECT * FROM g
  QUALIFY row_number() OVER (
    PARTITION BY subject_id
    ORDER BY n DESC,
             CASE WHEN rc IN ('Other', 'Unknown') AND ec IN ('Other', 'Unknown') THEN 1 ELSE 0 END,
             latest DESC, race DESC NULLS LAST) = 1),
death AS (SELECT subject_id, min(deathtime) AS d FROM admissions GROUP BY subject_id),
ids AS (SELECT subject_id FROM patients UNION SELECT subject_id FROM admissions)
SELECT CAST(ids.subject_id AS VARCHAR) AS patient_id, pick.race AS race_name, pick.rc AS race_category,
       pick.race AS ethnicity_name, pick.ec AS ethnicity_category, p.gender AS sex_name,
       CASE p.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex_category,
       CAST(NULL AS TIMESTAMP) AS birth_date, CASE WHEN death.d IS NULL THEN NULL WHEN year(death.d) > 2037 THEN death.d + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', death.d)) <> death.d THEN date_trunc('day', death.d) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', death.d) + INTERVAL 1 HOUR) = death.d OR timezone('America/New_York', timezone('America/New_York', death.d) - INTERVAL 1 HOUR) = death.d THEN NULL ELSE timezone('UTC', timezone('America/New_York', death.d)) END AS death_dttm,
       CAST(NULL AS VARCHAR) AS language_name, CAST(NULL AS VARCHAR) AS language_category
FROM ids
LEFT JOIN patients p ON ids.subject_id = p.subject_id
LEFT JOIN pick ON ids.subject_id = pick.subject_id
LEFT JOIN death ON ids.subject_id = death.subject_id
