-- Numbered start and end events of infusions with gaps and neighbouring actions.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH r AS (SELECT * FROM inputevents
        WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'meds' AND itemid IS NOT NULL
                         AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'UNSURE', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'TO MAP, ELSEWHERE')))
          AND (ordercategoryname IS NULL OR ordercategoryname <> '05-Med Bolus')
          AND (ordercategorydescription IS NULL OR ordercategorydescription <> 'Drug Push')),
  k AS (SELECT *, row_number() OVER (PARTITION BY hadm_id, itemid ORDER BY starttime, endtime, storetime NULLS LAST, orderid) AS i
        FROM (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY hadm_id, itemid, starttime, rate ORDER BY endtime, storetime NULLS LAST, orderid) = 1)),
  ev AS (SELECT hadm_id, itemid, 2 * i - 1 AS event_number, orderid, starttime AS event_time, 'start' AS action, rate AS dose_rate FROM k
         UNION ALL SELECT hadm_id, itemid, 2 * i, orderid, endtime, statusdescription, NULL FROM k)
SELECT hadm_id, itemid, event_number, orderid, event_time, action, dose_rate,
       epoch(event_time - lag(event_time) OVER w) / 60 AS gap_minutes, lag(action) OVER w AS previous_action, lead(action) OVER w AS next_action
FROM ev WINDOW w AS (PARTITION BY hadm_id, itemid ORDER BY event_number)
