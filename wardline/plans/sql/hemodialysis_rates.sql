-- Fluid output charted during hemodialysis procedures, per hour of the procedure.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH p AS (SELECT orderid, hadm_id, starttime, endtime, CASE WHEN valueuom = 'min' THEN round(value / 60, 2) ELSE value END AS duration_hours
           FROM procedureevents WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Hemodialysis')),
  c AS (SELECT hadm_id, charttime, valuenum FROM chartevents WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Ultrafiltrate Output'))
SELECT p.orderid, p.hadm_id, p.starttime, p.endtime, p.duration_hours, c.charttime, c.valuenum,
       round(CASE WHEN duration_hours <> 0 THEN c.valuenum / duration_hours END, 2) AS rate_per_hour
FROM p JOIN c ON p.hadm_id = c.hadm_id AND c.charttime BETWEEN p.starttime - INTERVAL 1 HOUR AND p.endtime + INTERVAL 1 HOUR
