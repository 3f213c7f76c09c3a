-- Source rows behind each mapping-sheet row.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH cnt AS (
  SELECT 'labevents' AS tbl, itemid, count(*) AS n FROM labevents GROUP BY itemid
  UNION ALL SELECT 'chartevents', itemid, count(*) FROM chartevents GROUP BY itemid
  UNION ALL SELECT 'procedureevents', itemid, count(*) FROM procedureevents GROUP BY itemid
  UNION ALL SELECT 'inputevents', itemid, count(*) FROM inputevents GROUP BY itemid),
  items AS (SELECT m.*, CASE WHEN length(CAST(m.itemid AS VARCHAR)) = 5 THEN 'labevents' ELSE d.linksto END AS tbl
            FROM code_map m LEFT JOIN d_items d ON m.itemid = d.itemid
            WHERE m.sheet IN ('vitals', 'labs', 'meds', 'resp', 'assessment', 'dialysis') AND m.itemid IS NOT NULL),
  texts AS (
    SELECT 'race' AS sheet, race AS txt, count(*) AS n FROM admissions WHERE race IS NOT NULL GROUP BY race
    UNION ALL SELECT 'discharge', discharge_location, count(*) FROM admissions WHERE discharge_location IS NOT NULL GROUP BY discharge_location
    UNION ALL SELECT 'careunit', careunit, count(*) FROM transfers WHERE careunit IS NOT NULL GROUP BY careunit)
SELECT i.sheet, i.sheet_row, i.itemid, i.source_code, i.category, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM items i LEFT JOIN cnt c ON i.itemid = c.itemid AND i.tbl = c.tbl
UNION ALL
SELECT m.sheet, m.sheet_row, m.itemid, m.source_code, m.category, CAST(coalesce(t.n, 0) AS BIGINT)
FROM code_map m LEFT JOIN texts t ON m.sheet = t.sheet AND m.source_code = t.txt
WHERE m.sheet IN ('race', 'discharge', 'careunit') AND m.source_code IS NOT NULL
