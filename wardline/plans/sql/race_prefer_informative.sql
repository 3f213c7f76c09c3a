-- Race categories per patient, placeholders only when nothing else.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'race' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
c AS (
  SELECT DISTINCT a.subject_id, CASE WHEN a.race IS NULL THEN 'Unknown' ELSE m.category END AS race_category
  FROM admissions a LEFT JOIN m ON a.race = m.source_code),
k AS (SELECT * FROM c WHERE race_category IS NOT NULL),
inf AS (SELECT subject_id, max(CASE WHEN race_category NOT IN ('Unknown', 'Other') THEN 1 ELSE 0 END) AS has_inf FROM k GROUP BY subject_id)
SELECT k.subject_id, k.race_category FROM k JOIN inf ON k.subject_id = inf.subject_id
WHERE inf.has_inf = 0 OR k.race_category NOT IN ('Unknown', 'Other')
