-- Dialysis procedures with the readings charted during them.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH p AS (SELECT o.orderid, o.hadm_id, i.label, o.starttime, o.endtime, row_number() OVER () AS n FROM procedureevents o
           JOIN (SELECT DISTINCT itemid, label FROM d_items WHERE label IN ('Hemodialysis', 'Dialysis - CRRT')) i ON o.itemid = i.itemid),
  c AS (SELECT e.*, i.label FROM (SELECT DISTINCT * FROM chartevents WHERE valuenum IS NOT NULL) e
        JOIN (SELECT DISTINCT itemid, label FROM d_items WHERE label IN ('Ultrafiltrate Output', 'Dialysate Rate')) i ON e.itemid = i.itemid)
SELECT p.orderid, any_value(p.hadm_id) AS hadm_id, any_value(p.label) AS procedure_label, any_value(p.starttime) AS starttime,
       any_value(p.endtime) AS endtime, count(c.itemid) AS n_readings,
       sum(c.valuenum) FILTER (WHERE c.label = 'Ultrafiltrate Output') AS ultrafiltrate_total,
       count(DISTINCT c.valuenum) FILTER (WHERE c.label = 'Dialysate Rate') AS n_dialysate_rates
FROM p LEFT JOIN c ON p.hadm_id = c.hadm_id AND c.charttime BETWEEN p.starttime - INTERVAL 1 HOUR AND p.endtime + INTERVAL 1 HOUR
GROUP BY p.orderid, p.n
