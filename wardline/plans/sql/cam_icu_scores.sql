-- Delirium features and verdict per admission and time.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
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
FROM rows
