-- Coverage between procedure intervals and related chart events.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH P AS (SELECT * FROM procedureevents WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Invasive Ventilation')),
  Q AS (SELECT * FROM chartevents WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'mode_name' AND itemid IS NOT NULL)),
  pm AS (SELECT p.orderid, EXISTS (SELECT 1 FROM Q c WHERE p.hadm_id = c.hadm_id AND c.charttime BETWEEN p.starttime - INTERVAL 1 HOUR AND p.endtime + INTERVAL 1 HOUR) AS m FROM P p),
  cm AS (SELECT (SELECT count(*) FROM P p WHERE p.hadm_id = c.hadm_id AND c.charttime BETWEEN p.starttime - INTERVAL 1 HOUR AND p.endtime + INTERVAL 1 HOUR) AS k FROM Q c)
SELECT CAST((SELECT count(*) FROM pm) AS BIGINT) AS intervals,
       CAST((SELECT count(*) FILTER (WHERE m) FROM pm) AS BIGINT) AS intervals_matched,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE m) / count(*) END FROM pm) AS interval_share,
       CAST((SELECT count(*) FROM cm) AS BIGINT) AS points,
       CAST((SELECT count(*) FILTER (WHERE k >= 1) FROM cm) AS BIGINT) AS points_matched,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE k >= 1) / count(*) END FROM cm) AS point_share,
       CAST((SELECT count(*) FILTER (WHERE k >= 2) FROM cm) AS BIGINT) AS points_multi
