-- Charting times whose best-ranked device rows name several devices.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH ids AS (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'device_name' AND itemid IS NOT NULL),
  dev AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'device' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  r AS (SELECT c.hadm_id, c.charttime, trim(c.value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS name FROM chartevents c
        WHERE c.itemid IN (SELECT itemid FROM ids) AND c.hadm_id IS NOT NULL AND c.value IS NOT NULL AND c.value <> 'None'),
  k AS (SELECT r.*, dev.category, coalesce(nullif(list_position(['IMV', 'NIPPV', 'CPAP', 'High Flow NC', 'Face Mask', 'Trach Collar', 'Nasal Cannula', 'Room Air', 'Other'], dev.category), 0), 10) AS rk
        FROM r LEFT JOIN dev ON r.name = dev.source_code),
  top AS (SELECT * FROM k QUALIFY rk = min(rk) OVER (PARTITION BY hadm_id, charttime))
SELECT hadm_id, charttime, any_value(category) AS best_category, list_sort(list(DISTINCT name)) AS device_names
FROM top GROUP BY hadm_id, charttime HAVING count(DISTINCT name) >= 2
