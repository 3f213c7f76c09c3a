-- Events of the respiratory sheet's items from the tables the dictionary routes them to.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH ids AS (SELECT DISTINCT itemid FROM code_map WHERE sheet = 'resp' AND itemid IS NOT NULL),
  d AS (SELECT itemid, label, linksto FROM d_items WHERE itemid IN (SELECT itemid FROM ids))
SELECT 'chartevents' AS source_table, c.hadm_id, c.stay_id, c.itemid, d.label, c.charttime AS time, c.value,
       c.valuenum, c.valueuom
FROM chartevents c JOIN d ON c.itemid = d.itemid AND d.linksto = 'chartevents'
UNION ALL
SELECT 'procedureevents', p.hadm_id, p.stay_id, p.itemid, d.label, p.endtime, CAST(NULL AS VARCHAR), p.value, p.valueuom
FROM procedureevents p JOIN d ON p.itemid = d.itemid AND d.linksto = 'procedureevents'
UNION ALL
SELECT 'inputevents', i.hadm_id, i.stay_id, i.itemid, d.label, i.starttime, CAST(NULL AS VARCHAR), i.rate, i.rateuom
FROM inputevents i JOIN d ON i.itemid = d.itemid AND d.linksto = 'inputevents'
