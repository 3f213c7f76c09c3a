-- Assessment table: coma, sedation, skin, delirium and breathing-trial rows with groups.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH grp AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'assessment_group' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  a AS (
    SELECT * FROM (
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('gcs_motor', 'gcs_verbal', 'gcs_eye') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  g AS (SELECT c.stay_id, c.charttime,
               max(c.valuenum) FILTER (WHERE it.cat = 'gcs_motor') AS m,
               max(CASE WHEN c.value = 'No Response-ETT' THEN 0 ELSE c.valuenum END) FILTER (WHERE it.cat = 'gcs_verbal') AS v,
               max(c.valuenum) FILTER (WHERE it.cat = 'gcs_eye') AS e
        FROM chartevents c JOIN it ON c.itemid = it.itemid GROUP BY c.stay_id, c.charttime),
  w AS (SELECT *, lag(charttime) OVER s AS pt, lag(m) OVER s AS pm0, lag(v) OVER s AS pv0, lag(e) OVER s AS pe0
        FROM g WINDOW s AS (PARTITION BY stay_id ORDER BY charttime)),
  p AS (SELECT stay_id, charttime, m, v, e,
               CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pm0 END AS pm,
               CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pv0 END AS pv,
               CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pe0 END AS pe
        FROM w),
  t AS (SELECT *, CASE WHEN v = 0 OR (v IS NULL AND pv = 0) THEN 15
                       WHEN pv = 0 THEN coalesce(m, 6) + coalesce(v, 5) + coalesce(e, 4)
                       ELSE coalesce(m, pm, 6) + coalesce(v, pv, 5) + coalesce(e, pe, 4) END AS total
        FROM p),
  j AS (SELECT t.*, i.hadm_id FROM t JOIN (SELECT DISTINCT stay_id, hadm_id FROM icustays WHERE hadm_id IS NOT NULL) i ON t.stay_id = i.stay_id),
  rows AS (
    SELECT hadm_id, charttime, 'gcs' AS assessment_name, 'gcs_total' AS assessment_category, total AS numerical_value FROM j
    UNION ALL SELECT hadm_id, charttime, 'gcs_motor', 'gcs_motor', coalesce(m, pm) FROM j
    UNION ALL SELECT hadm_id, charttime, 'gcs_verbal', 'gcs_verbal', coalesce(v, pv) FROM j
    UNION ALL SELECT hadm_id, charttime, 'gcs_eyes', 'gcs_eye', coalesce(e, pe) FROM j)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm, assessment_name,
       assessment_category, CAST(numerical_value AS DOUBLE) AS numerical_value,
       CAST(NULL AS VARCHAR) AS categorical_value, CAST(NULL AS VARCHAR) AS text_value
FROM rows)
    UNION ALL SELECT * FROM (
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('rass') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  r AS (SELECT c.hadm_id, c.charttime, c.value, CASE WHEN regexp_full_match(trim(substr(c.value, 1, 3)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(substr(c.value, 1, 3)) AS DOUBLE) END AS score
        FROM chartevents c JOIN it ON c.itemid = it.itemid WHERE c.hadm_id IS NOT NULL),
  k AS (SELECT hadm_id, charttime, score, any_value(value) AS value FROM r GROUP BY hadm_id, charttime, score)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm,
       'Richmond-RAS Scale' AS assessment_name, 'RASS' AS assessment_category, score AS numerical_value,
       CAST(NULL AS VARCHAR) AS categorical_value, value AS text_value
FROM k)
    UNION ALL SELECT * FROM (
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
FROM rows)
    UNION ALL SELECT * FROM (
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('cam_mental', 'cam_inattention', 'cam_thinking', 'cam_altered_loc', 'cam_rass_loc') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  r AS (SELECT c.hadm_id, c.charttime, it.cat, it.label, c.value FROM chartevents c JOIN it ON c.itemid = it.itemid
        WHERE c.value IS NOT NULL),
  one AS (SELECT hadm_id, charttime, cat, max(value) AS value, arg_max(label, [value, label]) AS label
          FROM r GROUP BY hadm_id, charttime, cat),
  w AS (SELECT hadm_id, charttime,
               max(value) FILTER (WHERE cat = 'cam_mental') AS mental,
               max(value) FILTER (WHERE cat = 'cam_inattention') AS inatt,
               max(value) FILTER (WHERE cat = 'cam_thinking') AS think,
               coalesce(max(value) FILTER (WHERE cat = 'cam_altered_loc'), max(value) FILTER (WHERE cat = 'cam_rass_loc')) AS loc
        FROM one GROUP BY hadm_id, charttime),
  v AS (SELECT hadm_id, charttime,
               CASE WHEN coalesce(contains(mental, 'Yes'), false) AND coalesce(contains(inatt, 'Yes'), false)
                         AND (coalesce(contains(think, 'Yes'), false) OR coalesce(contains(loc, 'Yes'), false)) THEN 'Positive'
                    WHEN coalesce(contains(mental, 'No'), false) OR coalesce(contains(inatt, 'No'), false)
                         OR (coalesce(contains(think, 'No'), false) AND coalesce(contains(loc, 'No'), false)) THEN 'Negative'
               END AS verdict
        FROM w),
  rows AS (SELECT hadm_id, charttime, label AS assessment_name,
                  CASE WHEN cat IN ('cam_altered_loc', 'cam_rass_loc') THEN 'cam_loc' ELSE cat END AS assessment_category,
                  value AS categorical_value FROM one
           UNION ALL SELECT hadm_id, charttime, 'cam_total', 'cam_total', verdict FROM v WHERE verdict IS NOT NULL)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm, assessment_name,
       assessment_category, CAST(NULL AS DOUBLE) AS numerical_value, categorical_value,
       CAST(NULL AS VARCHAR) AS text_value
FROM rows)
    UNION ALL SELECT * FROM (
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('sbt_delivery_pass_fail', 'sbt_fail_reason') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1)
SELECT CAST(c.hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN c.charttime IS NULL THEN NULL WHEN year(c.charttime) > 2037 THEN c.charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', c.charttime)) <> c.charttime THEN date_trunc('day', c.charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', c.charttime) + INTERVAL 1 HOUR) = c.charttime OR timezone('America/New_York', timezone('America/New_York', c.charttime) - INTERVAL 1 HOUR) = c.charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', c.charttime)) END AS recorded_dttm, it.label AS assessment_name,
       it.cat AS assessment_category, CAST(NULL AS DOUBLE) AS numerical_value,
       CASE WHEN it.cat = 'sbt_delivery_pass_fail' THEN CASE c.value WHEN 'Yes' THEN 'Pass' WHEN 'No' THEN 'Fail' END END
         AS categorical_value,
       CASE WHEN it.cat = 'sbt_fail_reason' THEN c.value END AS text_value
FROM chartevents c JOIN it ON c.itemid = it.itemid WHERE c.hadm_id IS NOT NULL))
SELECT a.hospitalization_id, a.recorded_dttm, a.assessment_name, a.assessment_category, a.categorical_value,
       a.text_value, grp.category AS assessment_group, a.numerical_value
FROM a LEFT JOIN grp ON a.assessment_category = grp.source_code
