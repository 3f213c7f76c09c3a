-- Missing count and rate per lab item and column.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH per AS (
  SELECT itemid, count(*) AS rows,
         count(*) FILTER (WHERE hadm_id IS NULL) AS hadm_id, count(*) FILTER (WHERE storetime IS NULL) AS storetime,
         count(*) FILTER (WHERE value IS NULL) AS value, count(*) FILTER (WHERE valuenum IS NULL) AS valuenum,
         count(*) FILTER (WHERE valueuom IS NULL) AS valueuom, count(*) FILTER (WHERE comments IS NULL) AS comments
  FROM labevents GROUP BY itemid)
SELECT itemid, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, nulls / rows AS null_rate
FROM per UNPIVOT (nulls FOR column_name IN (hadm_id, storetime, value, valuenum, valueuom, comments))
