-- Texts per item and column with their rows, share and rank.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH t AS (SELECT 'chartevents' AS source_table, 'value' AS column_name, c.itemid, value AS text
           FROM chartevents c JOIN d_items d ON c.itemid = d.itemid WHERE d.param_type IN ('Text', 'Checkbox')
           UNION ALL
           SELECT 'inputevents', column_name, itemid, text
           FROM (UNPIVOT (SELECT itemid, amountuom, rateuom, ordercategoryname, secondaryordercategoryname, ordercategorydescription
                          FROM inputevents) ON COLUMNS(* EXCLUDE itemid) INTO NAME column_name VALUE text)
           WHERE itemid IN (SELECT itemid FROM d_items)),
  n AS (SELECT source_table, column_name, itemid, text, count(*) AS n_rows FROM t WHERE text <> '' GROUP BY ALL)
SELECT source_table, column_name, n.itemid, text, label, n_rows, n_rows / sum(n_rows) OVER g AS share,
       row_number() OVER (g ORDER BY n_rows DESC, text) AS text_rank
FROM n JOIN d_items d ON n.itemid = d.itemid
WINDOW g AS (PARTITION BY source_table, column_name, n.itemid)
