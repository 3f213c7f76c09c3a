-- Braden sub-scores and a computed total when all six score.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('braden_activity', 'braden_friction', 'braden_mobility', 'braden_moisture', 'braden_nutrition', 'braden_sensory') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  r AS (SELECT c.hadm_id, c.charttime, it.cat, it.label, c.value FROM chartevents c JOIN it ON c.itemid = it.itemid),
  one AS (SELECT hadm_id, charttime, cat, coalesce(arg_max(label, value), max(label)) AS label, max(value) AS value
          FROM r GROUP BY hadm_id, charttime, cat),
  sc AS (SELECT *, CAST(CASE WHEN cat = 'braden_activity' AND value = 'Bedfast' THEN 1 WHEN cat = 'braden_activity' AND value = 'Chairfast' THEN 2 WHEN cat = 'braden_activity' AND value = 'Walks Occasionally' THEN 3 WHEN cat = 'braden_activity' AND value = 'Walks Frequently' THEN 4 WHEN cat = 'braden_friction' AND value = 'Problem' THEN 1 WHEN cat = 'braden_friction' AND value = 'Potential Problem' THEN 2 WHEN cat = 'braden_friction' AND value = 'No Apparent Problem' THEN 3 WHEN cat = 'braden_mobility' AND value = 'Completely Immobile' THEN 1 WHEN cat = 'braden_mobility' AND value = 'Very Limited' THEN 2 WHEN cat = 'braden_mobility' AND value = 'Slight Limitations' THEN 3 WHEN cat = 'braden_mobility' AND value = 'No Limitations' THEN 4 WHEN cat = 'braden_moisture' AND value = 'Consistently Moist' THEN 1 WHEN cat = 'braden_moisture' AND value = 'Moist' THEN 2 WHEN cat = 'braden_moisture' AND value = 'Occasionally Moist' THEN 3 WHEN cat = 'braden_moisture' AND value = 'Rarely Moist' THEN 4 WHEN cat = 'braden_nutrition' AND value = 'Very Poor' THEN 1 WHEN cat = 'braden_nutrition' AND value = 'Probably Inadequate' THEN 2 WHEN cat = 'braden_nutrition' AND value = 'Adequate' THEN 3 WHEN cat = 'braden_nutrition' AND value = 'Excellent' THEN 4 WHEN cat = 'braden_sensory' AND value = 'Completely Limited' THEN 1 WHEN cat = 'braden_sensory' AND value = 'Very Limited' THEN 2 WHEN cat = 'braden_sensory' AND value = 'Slight Impairment' THEN 3 WHEN cat = 'braden_sensory' AND value = 'No Impairment' THEN 4 END AS DOUBLE) AS score FROM one),
  tot AS (SELECT hadm_id, charttime, sum(score) AS total FROM sc GROUP BY hadm_id, charttime
          HAVING count(*) FILTER (WHERE score IS NOT NULL) = 6),
  rows AS (SELECT hadm_id, charttime, label AS assessment_name, cat AS assessment_category, score AS numerical_value,
                  value AS categorical_value FROM sc
           UNION ALL
           SELECT hadm_id, charttime, 'COMPUTED FROM SUB-SCORES; NOT ORIGINALLY AVAILABLE IN SOURCE', 'braden_total',
                  total, CAST(NULL AS VARCHAR) FROM tot)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm, assessment_name,
       assessment_category, numerical_value, categorical_value, CAST(NULL AS VARCHAR) AS text_value
FROM rows
