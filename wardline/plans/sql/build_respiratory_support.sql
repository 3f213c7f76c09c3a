-- Wide respiratory-support table per admission and time.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category AS var, sheet_row FROM code_map
            WHERE sheet = 'resp' AND itemid IS NOT NULL AND category IN ('device_name', 'vent_brand_name', 'mode_name', 'fio2_set', 'lpm_set', 'tidal_volume_set', 'resp_rate_set', 'pressure_control_set', 'pressure_support_set', 'flow_rate_set', 'peak_inspiratory_pressure_set', 'inspiratory_time_set', 'peep_set', 'tidal_volume_obs', 'resp_rate_obs', 'plateau_pressure_obs', 'peak_inspiratory_pressure_obs', 'peep_obs', 'minute_vent_obs', 'mean_airway_pressure_obs', 'tracheostomy')
            QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  ev AS (SELECT c.hadm_id, c.charttime AS t, it.var, it.sheet_row, c.value, c.valuenum FROM chartevents c
         JOIN it ON c.itemid = it.itemid
         UNION ALL
         SELECT p.hadm_id, p.endtime, it.var, it.sheet_row, CAST(NULL AS VARCHAR), p.value FROM procedureevents p
         JOIN it ON p.itemid = it.itemid),
  ev2 AS (SELECT hadm_id, t, var, sheet_row,
                 CASE WHEN var IN ('device_name', 'vent_brand_name', 'mode_name') THEN value END AS txt,
                 CASE WHEN var IN ('device_name', 'vent_brand_name', 'mode_name') THEN NULL
                      WHEN var = 'fio2_set' THEN CASE WHEN valuenum >= 20 AND valuenum <= 100 THEN valuenum / 100
                                                      WHEN valuenum > 0.2 AND valuenum <= 1 THEN valuenum END
                      ELSE valuenum END AS num
          FROM ev WHERE hadm_id IS NOT NULL),
  ev3 AS (SELECT * FROM ev2
          WHERE NOT (var = 'device_name' AND txt = 'None')
            AND ((var IN ('device_name', 'vent_brand_name', 'mode_name') AND txt IS NOT NULL) OR (var NOT IN ('device_name', 'vent_brand_name', 'mode_name') AND num IS NOT NULL))),
  dev AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'device' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  md AS (SELECT source_code, category, subcategory, label, decision, sheet_row FROM code_map WHERE sheet = 'mode' AND source_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  rk AS (SELECT ev3.*, CASE WHEN var = 'device_name'
                            THEN coalesce(nullif(list_position(['IMV', 'NIPPV', 'CPAP', 'High Flow NC', 'Face Mask', 'Trach Collar', 'Nasal Cannula', 'Room Air', 'Other'], dev.category), 0), 10)
                            ELSE 0 END AS rk
         FROM ev3 LEFT JOIN dev ON ev3.var = 'device_name' AND trim(ev3.txt, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = dev.source_code),
  w AS (SELECT hadm_id, t,
         arg_min(txt, [lpad(CAST(rk AS VARCHAR), 4, '0'), lpad(CAST(sheet_row AS VARCHAR), 10, '0'), txt]) FILTER (WHERE var = 'device_name') AS device_name,
         arg_min(txt, [lpad(CAST(rk AS VARCHAR), 4, '0'), lpad(CAST(sheet_row AS VARCHAR), 10, '0'), txt]) FILTER (WHERE var = 'vent_brand_name') AS vent_brand_name,
         arg_min(txt, [lpad(CAST(rk AS VARCHAR), 4, '0'), lpad(CAST(sheet_row AS VARCHAR), 10, '0'), txt]) FILTER (WHERE var = 'mode_name') AS mode_name,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'fio2_set') AS fio2_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'lpm_set') AS lpm_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'tidal_volume_set') AS tidal_volume_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'resp_rate_set') AS resp_rate_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'pressure_control_set') AS pressure_control_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'pressure_support_set') AS pressure_support_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'flow_rate_set') AS flow_rate_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'peak_inspiratory_pressure_set') AS peak_inspiratory_pressure_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'inspiratory_time_set') AS inspiratory_time_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'peep_set') AS peep_set,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'tidal_volume_obs') AS tidal_volume_obs,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'resp_rate_obs') AS resp_rate_obs,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'plateau_pressure_obs') AS plateau_pressure_obs,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'peak_inspiratory_pressure_obs') AS peak_inspiratory_pressure_obs,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'peep_obs') AS peep_obs,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'minute_vent_obs') AS minute_vent_obs,
         arg_min(num, [sheet_row, num]) FILTER (WHERE var = 'mean_airway_pressure_obs') AS mean_airway_pressure_obs,
         count(*) FILTER (WHERE var = 'tracheostomy') > 0 AS trach_val
        FROM rk GROUP BY hadm_id, t),
  w2 AS (SELECT w.*, dev.category AS device_category, md.category AS mode_category,
                coalesce(trim(w.device_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('Tracheostomy tube', 'Trach mask'), false) OR trach_val AS marks
         FROM w LEFT JOIN dev ON trim(w.device_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = dev.source_code LEFT JOIN md ON w.mode_name = md.source_code),
  w3 AS (SELECT *, coalesce(t >= min(t) FILTER (WHERE marks) OVER (PARTITION BY hadm_id), false) AS tracheostomy FROM w2)
SELECT CAST(hadm_id AS VARCHAR) AS hospitalization_id, CASE WHEN t IS NULL THEN NULL WHEN year(t) > 2037 THEN t + INTERVAL 5 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t)) <> t THEN date_trunc('day', t) + INTERVAL 7 HOUR WHEN timezone('America/New_York', timezone('America/New_York', t) + INTERVAL 1 HOUR) = t OR timezone('America/New_York', timezone('America/New_York', t) - INTERVAL 1 HOUR) = t THEN NULL ELSE timezone('UTC', timezone('America/New_York', t)) END AS recorded_dttm, device_name, device_category, vent_brand_name, mode_name, mode_category, tracheostomy, fio2_set, lpm_set, tidal_volume_set, resp_rate_set, pressure_control_set, pressure_support_set, flow_rate_set, peak_inspiratory_pressure_set, inspiratory_time_set, peep_set, tidal_volume_obs, resp_rate_obs, plateau_pressure_obs, peak_inspiratory_pressure_obs, peep_obs, minute_vent_obs, mean_airway_pressure_obs FROM w3
