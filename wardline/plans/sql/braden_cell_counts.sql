-- Charted values per Braden component at each admission and time.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS cat, label FROM code_map WHERE sheet = 'assessment' AND itemid IS NOT NULL AND category IN ('braden_activity', 'braden_friction', 'braden_mobility', 'braden_moisture', 'braden_nutrition', 'braden_sensory') QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1)
SELECT c.hadm_id, c.charttime,
       CAST(count(c.value) FILTER (WHERE it.cat = 'braden_activity') AS BIGINT) AS braden_activity,
       CAST(count(c.value) FILTER (WHERE it.cat = 'braden_friction') AS BIGINT) AS braden_friction,
       CAST(count(c.value) FILTER (WHERE it.cat = 'braden_mobility') AS BIGINT) AS braden_mobility,
       CAST(count(c.value) FILTER (WHERE it.cat = 'braden_moisture') AS BIGINT) AS braden_moisture,
       CAST(count(c.value) FILTER (WHERE it.cat = 'braden_nutrition') AS BIGINT) AS braden_nutrition,
       CAST(count(c.value) FILTER (WHERE it.cat = 'braden_sensory') AS BIGINT) AS braden_sensory
FROM chartevents c JOIN it ON c.itemid = it.itemid GROUP BY c.hadm_id, c.charttime
