-- Continuous dialysis per hospitalization and time; cells with different values are null.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS var FROM code_map
            WHERE sheet = 'dialysis' AND itemid IS NOT NULL AND subcategory = 'crrt' AND category IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  c AS (SELECT hadm_id, charttime, var, any_value(value) FILTER (WHERE var = 'crrt_mode_name') AS txt,
               any_value(valuenum) FILTER (WHERE var <> 'crrt_mode_name') AS num
        FROM chartevents JOIN it USING (itemid)
        WHERE hadm_id IS NOT NULL AND CASE WHEN var = 'crrt_mode_name' THEN value IS NOT NULL ELSE valuenum IS NOT NULL AND NOT isnan(valuenum) END
        GROUP BY ALL
        HAVING CASE WHEN var = 'crrt_mode_name' THEN count(DISTINCT value) ELSE count(DISTINCT valuenum) END = 1)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm,
       any_value(txt) AS crrt_mode_name,
       any_value(num) FILTER (WHERE var = 'blood_flow_rate') AS blood_flow_rate,
       any_value(num) FILTER (WHERE var = 'pre_filter_replacement_fluid_rate') AS pre_filter_replacement_fluid_rate,
       any_value(num) FILTER (WHERE var = 'post_filter_replacement_fluid_rate') AS post_filter_replacement_fluid_rate,
       any_value(num) FILTER (WHERE var = 'dialysate_flow_rate') AS dialysate_flow_rate,
       any_value(num) FILTER (WHERE var = 'ultrafiltration_out') AS ultrafiltration_out
FROM c GROUP BY hadm_id, charttime
