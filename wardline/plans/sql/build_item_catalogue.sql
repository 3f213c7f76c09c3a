-- All items of the dictionaries with their use, period, value ranges and mapping sheets.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH ev AS (
    SELECT 'labevents' AS source_table, itemid, subject_id, charttime AS t, valuenum AS v, NULL::DOUBLE AS a, NULL::TIMESTAMP AS d FROM labevents
    UNION ALL SELECT 'chartevents', itemid, subject_id, charttime, valuenum, NULL, NULL FROM chartevents
    UNION ALL SELECT 'procedureevents', itemid, subject_id, starttime, value, NULL, NULL FROM procedureevents
    UNION ALL SELECT 'inputevents', itemid, subject_id, starttime, rate, amount, NULL FROM inputevents
    UNION ALL SELECT 'ingredientevents', itemid, subject_id, starttime, rate, amount, NULL FROM ingredientevents
    UNION ALL SELECT 'datetimeevents', itemid, subject_id, charttime, NULL, NULL, value FROM datetimeevents),
  use AS (SELECT source_table, itemid, count(*) AS n, count(DISTINCT subject_id) AS p, min(t) AS t0, max(t) AS t1,
                 min(v) FILTER (WHERE NOT isnan(v)) AS v0, median(v) FILTER (WHERE NOT isnan(v)) AS v5, max(v) FILTER (WHERE NOT isnan(v)) AS v1,
                 min(a) FILTER (WHERE NOT isnan(a)) AS a0, median(a) FILTER (WHERE NOT isnan(a)) AS a5, max(a) FILTER (WHERE NOT isnan(a)) AS a1,
                 min(d) AS d0, max(d) AS d1 FROM ev GROUP BY ALL),
  it AS (SELECT 'labevents' AS source_table, itemid, label, category FROM d_labitems
         UNION ALL SELECT linksto, itemid, label, category FROM d_items_added
         WHERE linksto IN ('chartevents', 'procedureevents', 'inputevents', 'ingredientevents', 'datetimeevents')
         UNION ALL SELECT linksto, itemid, label, category FROM d_items
         WHERE linksto IN ('chartevents', 'procedureevents', 'inputevents', 'ingredientevents', 'datetimeevents')
           AND (linksto, itemid) NOT IN (SELECT (linksto, itemid) FROM d_items_added)),
  sh AS (SELECT itemid, list_sort(list(DISTINCT sheet)) AS sheets FROM code_map GROUP BY 1)
SELECT source_table, itemid, label, category, coalesce(n, 0) AS n_rows, coalesce(p, 0) AS n_patients, t0 AS first_time, t1 AS last_time,
       v0 AS value_min, v5 AS value_median, v1 AS value_max, a0 AS amount_min, a5 AS amount_median, a1 AS amount_max,
       d0 AS earliest_value, d1 AS latest_value, coalesce(sheets, []) AS sheets
FROM it LEFT JOIN use USING (source_table, itemid) LEFT JOIN sh USING (itemid)
