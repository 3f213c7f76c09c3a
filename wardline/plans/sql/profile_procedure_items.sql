-- Profile of every procedure item.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH 
  dp AS (SELECT * FROM d_items WHERE linksto = 'procedureevents'),
  np AS (SELECT itemid, count(*) AS n_rows, min(value) AS vmin, max(value) AS vmax, round(CAST(avg(CAST(value AS DECIMAL(38, 10))) AS DOUBLE), 2) AS vmean
         FROM procedureevents WHERE itemid IN (SELECT itemid FROM dp) GROUP BY itemid),
  pp AS (SELECT dp.itemid, dp.label, dp.abbreviation, dp.linksto, dp.category, dp.unitname, dp.param_type,
                CAST(coalesce(np.n_rows, 0) AS BIGINT) AS n_rows, np.vmin AS value_min, np.vmean AS value_mean,
                np.vmax AS value_max, CAST(NULL AS VARCHAR) AS top_values
         FROM dp LEFT JOIN np ON dp.itemid = np.itemid)
SELECT * FROM pp
