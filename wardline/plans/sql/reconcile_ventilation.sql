-- Ventilation procedures and charted ventilation episodes: pairs, and what only one side recorded.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, sheet_row FROM code_map WHERE sheet = 'resp' AND category = 'device_name' AND itemid IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  dev AS (SELECT source_code, category FROM code_map WHERE sheet = 'device' AND source_code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  ev AS (SELECT hadm_id, charttime AS t, value, sheet_row, category,
                coalesce(nullif(list_position(['IMV', 'NIPPV', 'CPAP', 'High Flow NC', 'Face Mask', 'Trach Collar', 'Nasal Cannula', 'Room Air', 'Other'], category), 0), 10) AS rk
         FROM chartevents JOIN it USING (itemid)
         LEFT JOIN dev ON trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = source_code
         WHERE hadm_id IS NOT NULL AND value IS NOT NULL AND value <> 'None'),
  d AS (SELECT hadm_id, t, category FROM ev QUALIFY row_number() OVER (PARTITION BY hadm_id, t ORDER BY rk, sheet_row, value) = 1),
  runs AS (SELECT *, coalesce(category = 'IMV', false) AS inv,
                  row_number() OVER (PARTITION BY hadm_id ORDER BY t)
                  - row_number() OVER (PARTITION BY hadm_id, coalesce(category = 'IMV', false) ORDER BY t) AS run,
                  lead(category) OVER (PARTITION BY hadm_id ORDER BY t) AS following FROM d),
  e AS (SELECT hadm_id, min(t) AS start_time, max(t) AS end_time, count(*) AS n_rows, arg_max(coalesce(following, ''), t) AS next
        FROM runs WHERE inv GROUP BY hadm_id, run),
  ep AS (SELECT hadm_id, row_number() OVER (PARTITION BY hadm_id ORDER BY start_time) AS episode_number,
                start_time AS episode_start, end_time AS episode_end FROM e),
  pr AS (SELECT hadm_id, orderid, starttime, endtime FROM procedureevents
         WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Invasive Ventilation'))
SELECT coalesce(pr.hadm_id, ep.hadm_id) AS hadm_id,
       CASE WHEN pr.orderid IS NULL THEN 'right_only' WHEN ep.hadm_id IS NULL THEN 'left_only' ELSE 'both' END AS side,
       orderid, starttime, endtime, episode_number, episode_start, episode_end,
       CASE WHEN pr.orderid IS NOT NULL AND ep.hadm_id IS NOT NULL
            THEN greatest(0, date_diff('microsecond', greatest(starttime, episode_start), least(endtime, episode_end)) / 3.6e9) END AS overlap_hours
FROM pr FULL JOIN ep ON pr.hadm_id = ep.hadm_id AND starttime - INTERVAL 1 HOUR <= episode_end AND episode_start <= endtime + INTERVAL 1 HOUR
