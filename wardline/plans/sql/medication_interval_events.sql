-- Infusion intervals as start and end events with continuation labels.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH ids AS (SELECT DISTINCT itemid FROM code_map WHERE sheet = 'meds' AND itemid IS NOT NULL
             AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'UNSURE', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'TO MAP, ELSEWHERE'))),
  r AS (SELECT * FROM inputevents
        WHERE itemid IN (SELECT itemid FROM ids)
          AND (ordercategoryname IS NULL OR ordercategoryname <> '05-Med Bolus')
          AND (ordercategorydescription IS NULL OR ordercategorydescription <> 'Drug Push')),
  k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY hadm_id, itemid, starttime, rate
                                                   ORDER BY endtime, storetime, orderid) = 1),
  ev AS (SELECT hadm_id, itemid, linkorderid, starttime, endtime, storetime, orderid, 0 AS seq, starttime AS t,
                'start' AS action, rate AS dose FROM k
         UNION ALL
         SELECT hadm_id, itemid, linkorderid, starttime, endtime, storetime, orderid, 1, endtime, statusdescription,
                CAST(NULL AS DOUBLE) FROM k),
  s AS (SELECT *, lag(t) OVER w AS pt, lag(action) OVER w AS pa FROM ev
        WINDOW w AS (PARTITION BY hadm_id, itemid ORDER BY starttime, endtime, storetime, orderid, seq))
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CAST(linkorderid AS VARCHAR) AS med_order_id, itemid,
       CASE WHEN t IS NULL THEN NULL WHEN year(t) > 2037 THEN t + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t)) <> t THEN date_trunc('day', t) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t) + INTERVAL 1 HOUR) = t OR timezone('America/New_York', timezone('America/New_York', t) - INTERVAL 1 HOUR) = t THEN NULL ELSE timezone('UTC', timezone('America/New_York', t)) END AS admin_dttm, dose AS med_dose,
       CASE WHEN t = pt THEN 'continue after ' || coalesce(pa, '') ELSE action END AS mar_action_name
FROM s
