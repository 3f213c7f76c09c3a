-- Per admission counts of related procedures and chart rows and which exist.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH P AS (SELECT * FROM procedureevents WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Invasive Ventilation')),
  Q AS (SELECT * FROM chartevents WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'mode_name' AND itemid IS NOT NULL)),
  a AS (SELECT hadm_id, count(*) AS n FROM P WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
  b AS (SELECT hadm_id, count(*) AS n FROM Q WHERE hadm_id IS NOT NULL GROUP BY hadm_id)
SELECT coalesce(a.hadm_id, b.hadm_id) AS hadm_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n_procedures,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_chart_rows,
       CASE WHEN a.n > 0 AND b.n > 0 THEN 'both' WHEN a.n > 0 THEN 'left_only' ELSE 'right_only' END AS side
FROM a FULL JOIN b ON a.hadm_id = b.hadm_id
