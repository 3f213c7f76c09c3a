-- Best edit-distance match of infusion item names against medication group keys.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH cand AS (SELECT DISTINCT lower(source_code) AS c FROM code_map WHERE sheet = 'med_group' AND source_code IS NOT NULL),
  names AS (SELECT itemid, label FROM d_items WHERE linksto = 'inputevents'),
  strs AS (SELECT itemid, label, lower(label) AS s FROM names
           UNION ALL
           SELECT itemid, label, tok FROM (SELECT itemid, label, unnest(regexp_split_to_array(lower(label), '[^\p{L}\p{N}]+')) AS tok FROM names)
           WHERE tok <> ''),
  sc AS (SELECT itemid, label, c, 100.0 * (1.0 - levenshtein(s, c) / greatest(length(s), length(c))) AS score
         FROM strs, cand),
  best AS (SELECT itemid, label, max(score) AS best_score FROM sc GROUP BY itemid, label)
SELECT b.itemid, b.label,
       CASE WHEN b.best_score >= 80 THEN (SELECT min(c) FROM sc WHERE sc.itemid = b.itemid AND sc.score = b.best_score) END
         AS matched_category,
       b.best_score
FROM best b
