-- Sedation scores from the leading signed number of their labels.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('rass') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  r AS (SELECT c.hadm_id, c.charttime, c.value, CASE WHEN regexp_full_match(trim(substr(c.value, 1, 3)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(substr(c.value, 1, 3)) AS DOUBLE) END AS score
        FROM chartevents c JOIN it ON c.itemid = it.itemid WHERE c.hadm_id IS NOT NULL),
  k AS (SELECT hadm_id, charttime, score, any_value(value) AS value FROM r GROUP BY hadm_id, charttime, score)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm,
       'Richmond-RAS Scale' AS assessment_name, 'RASS' AS assessment_category, score AS numerical_value,
       CAST(NULL AS VARCHAR) AS categorical_value, value AS text_value
FROM k
