-- Source texts with no row in their mapping sheet.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH dev AS (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'device_name' AND itemid IS NOT NULL),
  mode AS (SELECT itemid FROM code_map WHERE sheet = 'resp' AND category = 'mode_name' AND itemid IS NOT NULL),
  v AS (
    SELECT 'race' AS sheet, race AS source_value FROM admissions
    UNION ALL SELECT 'discharge', discharge_location FROM admissions
    UNION ALL SELECT 'careunit', careunit FROM transfers
    UNION ALL SELECT 'device', trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) FROM chartevents
      WHERE itemid IN (SELECT itemid FROM dev)
    UNION ALL SELECT 'mode', value FROM chartevents WHERE itemid IN (SELECT itemid FROM mode)),
  c AS (SELECT sheet, source_value, count(*) AS n FROM v
        WHERE source_value IS NOT NULL AND NOT (sheet = 'device' AND source_value = 'None') GROUP BY sheet, source_value)
SELECT c.sheet, c.source_value, CAST(c.n AS BIGINT) AS n_rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM code_map m WHERE m.sheet = c.sheet AND m.source_code = c.source_value)
