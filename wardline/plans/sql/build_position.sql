-- Position table: prone or not prone for every charted position.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS recorded_dttm, value AS position_name,
       CASE WHEN value = 'Prone' THEN 'prone' ELSE 'not_prone' END AS position_category
FROM chartevents
WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'assessment' AND category = 'position' AND itemid IS NOT NULL)
