-- Coma scale per stay and time with one-step carry-forward and a total.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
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
FROM rows
