-- Procedure intervals paired with related chart events inside them (1 h buffer).
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH P AS (SELECT * FROM procedureevents WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Invasive Ventilation')),
  Q AS (SELECT * FROM chartevents WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'mode_name' AND itemid IS NOT NULL))
SELECT p.hadm_id, p.orderid, p.itemid AS proc_itemid, p.starttime, p.endtime, c.itemid AS chart_itemid, c.charttime,
       c.value, c.valuenum
FROM P p JOIN Q c ON p.hadm_id = c.hadm_id AND c.charttime BETWEEN p.starttime - INTERVAL 1 HOUR AND p.endtime + INTERVAL 1 HOUR
