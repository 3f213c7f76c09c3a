-- Profiles of the dictionary items whose label contains 'pressure', any case.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH 
  d AS (SELECT * FROM d_items WHERE linksto = 'chartevents' AND lower(label) LIKE '%pressure%'),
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
         FROM d LEFT JOIN n ON d.itemid = n.itemid LEFT JOIN tf ON d.itemid = tf.itemid),
  dp AS (SELECT * FROM d_items WHERE linksto = 'procedureevents' AND lower(label) LIKE '%pressure%'),
  np AS (SELECT itemid, count(*) AS n_rows, min(value) AS vmin, max(value) AS vmax, round(CAST(avg(CAST(value AS DECIMAL(38, 10))) AS DOUBLE), 2) AS vmean
         FROM procedureevents WHERE itemid IN (SELECT itemid FROM dp) GROUP BY itemid),
  pp AS (SELECT dp.itemid, dp.label, dp.abbreviation, dp.linksto, dp.category, dp.unitname, dp.param_type,
                CAST(coalesce(np.n_rows, 0) AS BIGINT) AS n_rows, np.vmin AS value_min, np.vmean AS value_mean,
                np.vmax AS value_max, CAST(NULL AS VARCHAR) AS top_values
         FROM dp LEFT JOIN np ON dp.itemid = np.itemid),
  di AS (SELECT * FROM d_items WHERE linksto = 'inputevents' AND lower(label) LIKE '%pressure%'),
  ni AS (SELECT itemid, count(*) AS n_rows, min(rate) AS vmin, max(rate) AS vmax, round(CAST(avg(CAST(rate AS DECIMAL(38, 10))) AS DOUBLE), 2) AS vmean
         FROM inputevents WHERE itemid IN (SELECT itemid FROM di) GROUP BY itemid),
  ip AS (SELECT di.itemid, di.label, di.abbreviation, di.linksto, di.category, di.unitname, di.param_type,
                CAST(coalesce(ni.n_rows, 0) AS BIGINT) AS n_rows, ni.vmin AS value_min, ni.vmean AS value_mean,
                ni.vmax AS value_max, CAST(NULL AS VARCHAR) AS top_values
         FROM di LEFT JOIN ni ON di.itemid = ni.itemid)
SELECT 'pressure' AS kw, * FROM (SELECT * FROM cp UNION ALL SELECT * FROM pp UNION ALL SELECT * FROM ip)
