-- Breathing-trial outcome and reasons, one row per chart row.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('sbt_delivery_pass_fail', 'sbt_fail_reason') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1)
SELECT CAST(c.hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN c.charttime IS NULL THEN NULL WHEN year(c.charttime) > 2037 THEN c.charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', c.charttime)) <> c.charttime THEN date_trunc('day', c.charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', c.charttime) + INTERVAL 1 HOUR) = c.charttime OR timezone('America/New_York', timezone('America/New_York', c.charttime) - INTERVAL 1 HOUR) = c.charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', c.charttime)) END AS recorded_dttm, it.label AS assessment_name,
       it.cat AS assessment_category, CAST(NULL AS DOUBLE) AS numerical_value,
       CASE WHEN it.cat = 'sbt_delivery_pass_fail' THEN CASE c.value WHEN 'Yes' THEN 'Pass' WHEN 'No' THEN 'Fail' END END
         AS categorical_value,
       CASE WHEN it.cat = 'sbt_fail_reason' THEN c.value END AS text_value
FROM chartevents c JOIN it ON c.itemid = it.itemid WHERE c.hadm_id IS NOT NULL
