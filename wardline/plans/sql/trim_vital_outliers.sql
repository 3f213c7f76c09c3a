-- Vital readings within each item's 0.5th to 99.5th percentile.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH ids AS (SELECT DISTINCT itemid FROM code_map
             WHERE sheet = 'vitals' AND itemid IS NOT NULL AND (category IS NULL OR category <> 'NO MAPPING')),
  r AS (SELECT * FROM chartevents WHERE itemid IN (SELECT itemid FROM ids) AND valuenum IS NOT NULL),
  b AS (SELECT itemid, quantile_cont(valuenum, 0.005) AS lo, quantile_cont(valuenum, 0.995) AS hi FROM r GROUP BY itemid)
SELECT r.subject_id, r.hadm_id, r.stay_id, r.itemid, r.charttime, r.storetime, r.value, r.valuenum, r.valueuom
FROM r JOIN b ON r.itemid = b.itemid WHERE r.valuenum BETWEEN b.lo AND b.hi
