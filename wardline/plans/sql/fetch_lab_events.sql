-- Lab results of the five-digit items of the labs sheet that belong to an admission.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT * FROM labevents
WHERE hadm_id IS NOT NULL
  AND itemid IN (SELECT itemid FROM code_map WHERE sheet = 'labs' AND itemid IS NOT NULL AND length(CAST(itemid AS VARCHAR)) = 5)
