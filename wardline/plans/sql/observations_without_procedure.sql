-- Related chart events inside no procedure interval.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH P AS (SELECT * FROM procedureevents WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Invasive Ventilation')),
  Q AS (SELECT * FROM chartevents WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'mode_name' AND itemid IS NOT NULL))
SELECT c.* FROM Q c WHERE NOT EXISTS (SELECT 1 FROM P p WHERE p.hadm_id = c.hadm_id AND c.charttime BETWEEN p.starttime - INTERVAL 1 HOUR AND p.endtime + INTERVAL 1 HOUR)
