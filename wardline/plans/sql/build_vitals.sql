-- Vitals table: mapped vital items and temperatures, one row per time, category and value.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH 
  it AS (SELECT itemid, subcategory AS part, label FROM code_map
         WHERE sheet = 'vitals' AND itemid IS NOT NULL AND subcategory IN ('celsius', 'fahrenheit', 'site')
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  tr AS (SELECT c.hadm_id, c.charttime, c.value, c.valuenum, it.part, it.label
         FROM chartevents c JOIN it ON c.itemid = it.itemid WHERE c.hadm_id IS NOT NULL),
  tg AS (SELECT hadm_id, charttime,
                max(valuenum) FILTER (WHERE part = 'celsius') AS c,
                arg_max(label, valuenum) FILTER (WHERE part = 'celsius' AND valuenum IS NOT NULL) AS cl,
                max(valuenum) FILTER (WHERE part = 'fahrenheit') AS f,
                arg_max(label, valuenum) FILTER (WHERE part = 'fahrenheit' AND valuenum IS NOT NULL) AS fl,
                max(value) FILTER (WHERE part = 'site') AS site
         FROM tr GROUP BY hadm_id, charttime),
  temps AS (SELECT hadm_id, charttime, CASE WHEN c IS NOT NULL THEN cl ELSE fl END AS vital_name,
                   'temp_c' AS vital_category,
                   CASE WHEN c IS NOT NULL THEN c ELSE round((f - 32) * 5 / 9, 1) END AS vital_value,
                   site AS meas_site_name
            FROM tg WHERE c IS NOT NULL OR f IS NOT NULL),
  vi AS (SELECT itemid, category, label, subcategory FROM code_map
         WHERE sheet = 'vitals' AND itemid IS NOT NULL AND (category IS NULL OR category <> 'NO MAPPING')
           AND (subcategory IS NULL OR subcategory NOT IN ('celsius', 'fahrenheit', 'site'))
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  std AS (SELECT c.hadm_id, c.charttime, vi.label AS vital_name, vi.category AS vital_category,
                 CASE WHEN vi.subcategory = 'lb' THEN round(c.valuenum / 2.205, 1) ELSE c.valuenum END AS vital_value,
                 CAST(NULL AS VARCHAR) AS meas_site_name
          FROM chartevents c JOIN vi ON c.itemid = vi.itemid
          WHERE c.hadm_id IS NOT NULL AND c.valuenum IS NOT NULL),
  allv AS (SELECT * FROM std UNION ALL SELECT * FROM temps)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm, vital_name, vital_category,
       vital_value, meas_site_name
FROM allv
QUALIFY row_number() OVER (PARTITION BY hadm_id, charttime, vital_category, vital_value ORDER BY vital_name) = 1
