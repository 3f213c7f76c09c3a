-- Size, age, length of stay, mortality and ventilation of the ICU cohort per care unit and period, with totals.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, sheet_row FROM code_map WHERE sheet = 'resp' AND category = 'device_name' AND itemid IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  dev AS (SELECT source_code, category FROM code_map WHERE sheet = 'device' AND source_code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  -- An invasive device ranks first, so one such row at a time decides it.
  imv AS (SELECT DISTINCT hadm_id, charttime AS t FROM chartevents JOIN it USING (itemid)
          JOIN dev ON trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = source_code
          WHERE hadm_id IS NOT NULL AND value <> 'None' AND category = 'IMV'),
  s AS (SELECT i.subject_id, i.first_careunit AS care_unit, p.anchor_year_group AS year_group,
               q.anchor_age + year(a.admittime) - q.anchor_year AS age, date_diff('microsecond', i.intime, i.outtime) / 3.6e9 AS hours,
               a.deathtime IS NOT NULL AS died,
               EXISTS (SELECT 1 FROM imv WHERE imv.hadm_id = i.hadm_id AND t BETWEEN i.intime AND i.outtime) AS ventilated
        FROM icustays i JOIN admissions a ON a.hadm_id = i.hadm_id JOIN patients p ON p.subject_id = i.subject_id
        LEFT JOIN patients q ON q.subject_id = a.subject_id)
SELECT care_unit, year_group, count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients, CAST(median(age) AS DOUBLE) AS median_age,
       median(hours) AS median_hours, avg(died::INT) AS died_share, avg(ventilated::INT) AS ventilated_share
FROM s GROUP BY CUBE (care_unit, year_group) HAVING count(*) > 0
