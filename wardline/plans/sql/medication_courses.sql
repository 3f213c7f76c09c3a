-- Courses of touching or overlapping infusions per hospitalization and medication.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT itemid, category FROM code_map
           WHERE sheet = 'meds' AND itemid IS NOT NULL
             AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'UNSURE', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'TO MAP, ELSEWHERE'))
           QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  i AS (SELECT DISTINCT hadm_id, category AS med_category, orderid, starttime AS s, greatest(starttime, endtime) AS e
        FROM inputevents JOIN m USING (itemid)
        WHERE category IS NOT NULL AND ordercategoryname IS DISTINCT FROM '05-Med Bolus'
          AND ordercategorydescription IS DISTINCT FROM 'Drug Push'),
  r AS (SELECT *, max(e) OVER (PARTITION BY hadm_id, med_category ORDER BY s, e, orderid
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM i),
  n AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR s > reached)
                  OVER (PARTITION BY hadm_id, med_category ORDER BY s, e, orderid) AS course_number FROM r),
  c AS (SELECT hadm_id, med_category, course_number, min(s) AS start_time, max(e) AS end_time,
               count(DISTINCT orderid) AS n_orders FROM n GROUP BY ALL)
SELECT hadm_id, med_category, course_number, start_time, end_time,
       date_diff('microsecond', start_time, end_time) / 3.6e9 AS hours, n_orders,
       date_diff('microsecond', lag(end_time) OVER (PARTITION BY hadm_id, med_category ORDER BY course_number), start_time) / 3.6e9 AS pause_hours
FROM c
