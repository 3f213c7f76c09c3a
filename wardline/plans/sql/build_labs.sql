-- Labs table: one row per admission, collect and result time, category and value.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH ids AS (SELECT DISTINCT itemid FROM code_map WHERE sheet = 'labs' AND itemid IS NOT NULL
             AND decision IN ('TO MAP, AS IS', 'TO MAP, CONVERT UOM', 'UNSURE')),
  nm AS (SELECT itemid, label, category FROM code_map
         WHERE sheet = 'labs' AND itemid IS NOT NULL
           AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'NOT AVAILABLE'))
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  le0 AS (SELECT l.hadm_id, l.charttime, l.storetime, nm.label AS lab_name, nm.category AS lab_category,
                 CASE WHEN l.valuenum IS NULL THEN l.comments ELSE l.value END AS v0,
                 CASE WHEN l.valuenum IS NOT NULL THEN l.valuenum ELSE CASE WHEN l.comments IS NULL THEN NULL WHEN lower(l.comments) LIKE '%ptt%' AND lower(l.comments) LIKE '%unable%' THEN TRY_CAST(NULLIF(regexp_extract(l.comments, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) WHEN lower(l.comments) LIKE '%not done%' OR lower(l.comments) LIKE '%unable%' THEN NULL ELSE TRY_CAST(NULLIF(regexp_extract(l.comments, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) END END AS n0,
                 l.valueuom AS u0
          FROM labevents l LEFT JOIN nm ON l.itemid = nm.itemid
          WHERE l.itemid IN (SELECT itemid FROM ids) AND length(CAST(l.itemid AS VARCHAR)) = 5 AND l.hadm_id IS NOT NULL),
  le AS (SELECT hadm_id, charttime, storetime, lab_name, lab_category,
                CASE WHEN lab_category = 'calcium_ionized' THEN CAST(n0 * 4 AS VARCHAR)
                     WHEN lab_category IN ('troponin_t', 'troponin_i') THEN CAST(n0 * 1000 AS VARCHAR) ELSE v0 END AS lab_value,
                CASE WHEN lab_category = 'calcium_ionized' THEN n0 * 4
                     WHEN lab_category IN ('troponin_t', 'troponin_i') THEN n0 * 1000 ELSE n0 END AS lab_value_numeric,
                CASE WHEN lab_category = 'calcium_ionized' THEN 'mg/dL'
                     WHEN lab_category IN ('troponin_t', 'troponin_i') THEN 'ng/L' ELSE u0 END AS reference_unit,
                0 AS src
         FROM le0),
  ce AS (SELECT c.hadm_id, c.charttime, c.storetime, nm.label AS lab_name, nm.category AS lab_category,
                c.value AS lab_value, c.valuenum AS lab_value_numeric, c.valueuom AS reference_unit, 1 AS src
         FROM chartevents c LEFT JOIN nm ON c.itemid = nm.itemid
         WHERE c.itemid IN (SELECT itemid FROM ids) AND length(CAST(c.itemid AS VARCHAR)) = 6 AND c.hadm_id IS NOT NULL),
  u AS (SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN charttime IS NULL THEN NULL WHEN year(charttime) > 2037 THEN charttime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime)) <> charttime THEN date_trunc('day', charttime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', charttime) + INTERVAL 1 HOUR) = charttime OR timezone('America/New_York', timezone('America/New_York', charttime) - INTERVAL 1 HOUR) = charttime THEN NULL ELSE timezone('UTC', timezone('America/New_York', charttime)) END AS lab_collect_dttm,
               CASE WHEN storetime IS NULL THEN NULL WHEN year(storetime) > 2037 THEN storetime + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', storetime)) <> storetime THEN date_trunc('day', storetime) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', storetime) + INTERVAL 1 HOUR) = storetime OR timezone('America/New_York', timezone('America/New_York', storetime) - INTERVAL 1 HOUR) = storetime THEN NULL ELSE timezone('UTC', timezone('America/New_York', storetime)) END AS lab_result_dttm, lab_name, lab_category, lab_value, lab_value_numeric,
               reference_unit, src
        FROM (SELECT * FROM le UNION ALL SELECT * FROM ce)),
  k AS (SELECT * FROM u WHERE lab_result_dttm IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hospitalization_id, lab_collect_dttm, lab_result_dttm, lab_category,
                                                lab_value_numeric ORDER BY src) = 1)
SELECT hospitalization_id, CAST(NULL AS TIMESTAMP) AS lab_order_dttm, lab_collect_dttm, lab_result_dttm,
       CAST(NULL AS VARCHAR) AS lab_order_name, CAST(NULL AS VARCHAR) AS lab_order_category, lab_name, lab_category,
       lab_value, lab_value_numeric, reference_unit, CAST(NULL AS VARCHAR) AS lab_specimen_name,
       CAST(NULL AS VARCHAR) AS lab_specimen_category, CAST(NULL AS VARCHAR) AS lab_loinc_code
FROM k
