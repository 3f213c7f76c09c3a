-- Lab and bedside rows without a hospitalization, and the one they belong to.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH r AS (SELECT 'labevents' AS source_table, labevent_id, subject_id, itemid, charttime, value, valuenum, CAST(NULL AS BIGINT) AS by_stay
           FROM labevents WHERE hadm_id IS NULL
           UNION ALL
           SELECT 'chartevents', NULL, c.subject_id, itemid, charttime, value, valuenum, i.hadm_id
           FROM chartevents c LEFT JOIN icustays i ON c.stay_id = i.stay_id WHERE c.hadm_id IS NULL)
SELECT source_table, labevent_id, subject_id, itemid, charttime, value, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS valuenum,
       coalesce(by_stay, by_time) AS hadm_id, CASE WHEN by_stay IS NOT NULL THEN 'stay' WHEN by_time IS NOT NULL THEN 'time' END AS method
FROM (SELECT r.*, (SELECT a.hadm_id FROM admissions a WHERE a.subject_id = r.subject_id AND r.charttime BETWEEN a.admittime AND a.dischtime
                   ORDER BY a.admittime DESC, a.hadm_id LIMIT 1) AS by_time FROM r)
