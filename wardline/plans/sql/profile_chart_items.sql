-- Profile of every bedside chart item.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH 
  d AS (SELECT * FROM d_items WHERE linksto = 'chartevents'),
  n AS (SELECT itemid, count(*) AS n_rows, min(valuenum) AS vmin, max(valuenum) AS vmax, round(CAST(avg(CAST(valuenum AS DECIMAL(38, 10))) AS DOUBLE), 2) AS vmean
        FROM chartevents WHERE itemid IN (SELECT itemid FROM d) GROUP BY itemid),
  tc AS (SELECT itemid, value, count(*) AS k FROM chartevents
         WHERE itemid IN (SELECT itemid FROM d) AND value IS NOT NULL AND value <> '' GROUP BY itemid, value),
  tf AS (SELECT itemid, string_agg(value || ': ' || k, ', ' ORDER BY k DESC, value) AS freq FROM tc GROUP BY itemid),
  cp AS (SELECT d.itemid, d.label, d.abbreviation, d.linksto, d.category, d.unitname, d.param_type,
                CAST(coalesce(n.n_rows, 0) AS BIGINT) AS n_rows,
                CASE WHEN d.param_type = 'Numeric' THEN n.vmin END AS value_min,
                CASE WHEN d.param_type = 'Numeric' THEN n.vmean END AS value_mean,
                CASE WHEN d.param_type = 'Numeric' THEN n.vmax END AS value_max,
                CASE WHEN d.param_type = 'Numeric' THEN NULL
                     WHEN d.param_type IN ('Text', 'Checkbox') THEN tf.freq ELSE d.param_type END AS top_values
         FROM d LEFT JOIN n ON d.itemid = n.itemid LEFT JOIN tf ON d.itemid = tf.itemid)
SELECT * FROM cp
