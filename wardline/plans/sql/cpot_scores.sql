-- Pain observation sub-scores by substring rules.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('cpot_facial', 'cpot_body', 'cpot_muscle', 'cpot_vocal') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  r AS (SELECT c.hadm_id, c.charttime, it.cat, it.label, c.value FROM chartevents c JOIN it ON c.itemid = it.itemid
        WHERE c.hadm_id IS NOT NULL),
  s AS (SELECT *, CAST(CASE WHEN cat = 'cpot_facial' AND contains(value, 'Relaxed') THEN 0 WHEN cat = 'cpot_facial' AND contains(value, 'Tense') THEN 1 WHEN cat = 'cpot_facial' AND contains(value, 'Grimacing') THEN 2 WHEN cat = 'cpot_body' AND contains(value, 'Absence') THEN 0 WHEN cat = 'cpot_body' AND contains(value, 'Protection') THEN 1 WHEN cat = 'cpot_body' AND contains(value, 'Restless') THEN 2 WHEN cat = 'cpot_muscle' AND contains(value, 'Relaxed') THEN 0 WHEN cat = 'cpot_muscle' AND contains(value, 'Tense') THEN 1 WHEN cat = 'cpot_muscle' AND contains(value, 'Very') THEN 2 WHEN cat = 'cpot_vocal' AND contains(value, 'normal') THEN 1 WHEN cat = 'cpot_vocal' AND contains(value, 'moaning') THEN 2 WHEN cat = 'cpot_vocal' AND contains(value, 'sobbing') THEN 3 END AS DOUBLE) AS score FROM r),
  k AS (SELECT hadm_id, charttime, cat, score, any_value(label) AS label, any_value(value) AS value
        FROM s GROUP BY hadm_id, charttime, cat, score)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm, label AS assessment_name,
       cat AS assessment_category, score AS numerical_value, value AS categorical_value, CAST(NULL AS VARCHAR) AS text_value
FROM k
