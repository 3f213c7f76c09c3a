-- Organ-failure scores of every ICU stay and day.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH lm AS (SELECT itemid, category AS cat FROM code_map
            WHERE sheet = 'labs' AND itemid IS NOT NULL
              AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'NOT AVAILABLE'))
            QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  li AS (SELECT * FROM lm WHERE itemid IN (SELECT itemid FROM code_map WHERE sheet = 'labs' AND decision IN ('TO MAP, AS IS', 'TO MAP, CONVERT UOM', 'UNSURE'))),
  l0 AS (SELECT hadm_id, charttime AS t, storetime AS st, cat,
                CASE WHEN valuenum IS NOT NULL THEN valuenum
                     WHEN (lower(comments) LIKE '%not done%' OR lower(comments) LIKE '%unable%')
                          AND NOT (lower(comments) LIKE '%ptt%' AND lower(comments) LIKE '%unable%') THEN NULL
                     ELSE TRY_CAST(nullif(regexp_extract(comments, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) END AS v
         FROM labevents JOIN li USING (itemid) WHERE itemid BETWEEN 10000 AND 99999
         UNION ALL SELECT hadm_id, charttime, storetime, cat, valuenum FROM chartevents JOIN li USING (itemid) WHERE itemid BETWEEN 100000 AND 999999),
  -- Results stored in the repeated autumn hour have no result time and are not in the labs table.
  lab AS (SELECT * FROM l0 WHERE hadm_id IS NOT NULL AND v IS NOT NULL AND st IS NOT NULL AND NOT (year(st) <= 2037
            AND timezone('America/New_York', timezone('America/New_York', st)) = st
            AND (timezone('America/New_York', timezone('America/New_York', st) + INTERVAL 1 HOUR) = st
                 OR timezone('America/New_York', timezone('America/New_York', st) - INTERVAL 1 HOUR) = st))),
  vm AS (SELECT itemid, category AS cat FROM code_map WHERE sheet = 'vitals' AND itemid IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  am AS (SELECT itemid, category AS cat FROM code_map WHERE sheet = 'assessment' AND category IN ('gcs_motor', 'gcs_verbal', 'gcs_eye')
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  g AS (SELECT stay_id, charttime AS t, max(valuenum) FILTER (WHERE cat = 'gcs_motor') AS m,
               max(CASE WHEN value = 'No Response-ETT' THEN 0 ELSE valuenum END) FILTER (WHERE cat = 'gcs_verbal') AS v,
               max(valuenum) FILTER (WHERE cat = 'gcs_eye') AS e
        FROM chartevents JOIN am USING (itemid) GROUP BY ALL),
  gp AS (SELECT *, lag({'t': t, 'm': m, 'v': v, 'e': e}) OVER (PARTITION BY stay_id ORDER BY t) AS q FROM g),
  gq AS (SELECT stay_id, t, m, v, e, CASE WHEN q.t > t - INTERVAL 6 HOUR THEN q END AS p FROM gp),
  coma AS (SELECT hadm_id, t, CASE WHEN coalesce(v, p.v) = 0 THEN 15
                                   WHEN p.v = 0 THEN coalesce(m, 6) + v + coalesce(e, 4)
                                   ELSE coalesce(m, p.m, 6) + coalesce(v, p.v, 5) + coalesce(e, p.e, 4) END AS total
           FROM gq JOIN icustays USING (stay_id)),
  rm AS (SELECT itemid, category AS cat, sheet_row FROM code_map WHERE sheet = 'resp' AND itemid IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  fi AS (SELECT hadm_id, charttime AS t, sheet_row, CASE WHEN valuenum BETWEEN 20 AND 100 THEN valuenum / 100 WHEN valuenum > 0.2 AND valuenum <= 1 THEN valuenum END AS f
         FROM chartevents JOIN rm USING (itemid) WHERE cat = 'fio2_set'),
  fio AS (SELECT hadm_id, t, f FROM fi WHERE f IS NOT NULL QUALIFY row_number() OVER (PARTITION BY hadm_id, t ORDER BY sheet_row, f) = 1),
  ox AS (SELECT l.hadm_id, l.t, l.v / fio.f AS r FROM lab l ASOF JOIN fio ON l.hadm_id = fio.hadm_id AND l.t >= fio.t
         WHERE cat = 'po2_arterial' AND fio.t >= l.t - INTERVAL 4 HOUR),
  dev AS (SELECT source_code, category FROM code_map WHERE sheet = 'device' AND source_code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY sheet_row DESC) = 1),
  -- The three devices that count rank before all others, so one such row at a time decides it.
  sup AS (SELECT hadm_id, charttime AS t FROM chartevents JOIN rm USING (itemid)
          JOIN dev ON trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = source_code
          WHERE cat = 'device_name' AND value <> 'None' AND dev.category IN ('IMV', 'NIPPV', 'CPAP')),
  r AS (SELECT hadm_id, t, 'coagulation' AS o, CASE WHEN v < 20 THEN 4 WHEN v < 50 THEN 3 WHEN v < 100 THEN 2 WHEN v < 150 THEN 1 ELSE 0 END AS p
        FROM lab WHERE cat = 'platelet_count'
        UNION ALL SELECT hadm_id, t, 'liver', CASE WHEN v >= 12 THEN 4 WHEN v >= 6 THEN 3 WHEN v >= 2 THEN 2 WHEN v >= 1.2 THEN 1 ELSE 0 END FROM lab WHERE cat = 'bilirubin_total'
        UNION ALL SELECT hadm_id, t, 'renal', CASE WHEN v >= 5 THEN 4 WHEN v >= 3.5 THEN 3 WHEN v >= 2 THEN 2 WHEN v >= 1.2 THEN 1 ELSE 0 END FROM lab WHERE cat = 'creatinine'
        UNION ALL SELECT hadm_id, t, 'cns', CASE WHEN total < 6 THEN 4 WHEN total < 10 THEN 3 WHEN total < 13 THEN 2 WHEN total < 15 THEN 1 ELSE 0 END FROM coma
        UNION ALL SELECT hadm_id, charttime, 'map', CASE WHEN valuenum < 70 THEN 1 ELSE 0 END FROM chartevents JOIN vm USING (itemid) WHERE cat = 'map' AND valuenum IS NOT NULL
        UNION ALL SELECT hadm_id, t, 'ox', CASE WHEN r < 100 THEN 4 WHEN r < 200 THEN 3 WHEN r < 300 THEN 2 WHEN r < 400 THEN 1 ELSE 0 END FROM ox
        UNION ALL SELECT hadm_id, t, 'support', 1 FROM sup),
  mm AS (SELECT itemid, category AS cat FROM code_map WHERE sheet = 'meds' AND itemid IS NOT NULL
           AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'UNSURE', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'TO MAP, ELSEWHERE'))
         QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  inf AS (SELECT hadm_id, starttime AS s, greatest(starttime, endtime) AS e,
                 CASE WHEN cat = 'dobutamine' THEN 2 WHEN cat = 'dopamine' THEN CASE WHEN rate > 15 THEN 4 WHEN rate > 5 THEN 3 ELSE 2 END
                      WHEN rate > 0.1 THEN 4 ELSE 3 END AS p
          FROM inputevents JOIN mm USING (itemid)
          WHERE cat IN ('dobutamine', 'dopamine', 'norepinephrine', 'epinephrine') AND rateuom = 'mcg/kg/min' AND rate > 0 AND NOT isnan(rate)
            AND ordercategoryname IS DISTINCT FROM '05-Med Bolus' AND ordercategorydescription IS DISTINCT FROM 'Drug Push'),
  d AS (SELECT stay_id, hadm_id, n AS day_number, intime + n * INTERVAL 24 HOUR AS day_start,
               least(outtime, intime + (n + 1) * INTERVAL 24 HOUR) AS day_end
        FROM (SELECT *, unnest(range(0, 10000)) AS n FROM icustays) WHERE intime + n * INTERVAL 24 HOUR < outtime),
  w AS (SELECT stay_id, day_number, max(p) FILTER (WHERE o = 'coagulation') AS coagulation, max(p) FILTER (WHERE o = 'liver') AS liver,
               max(p) FILTER (WHERE o = 'renal') AS renal, max(p) FILTER (WHERE o = 'cns') AS cns, max(p) FILTER (WHERE o = 'map') AS map,
               max(p) FILTER (WHERE o = 'ox') AS ox, max(p) FILTER (WHERE o = 'support') AS support
        FROM d JOIN r ON r.hadm_id = d.hadm_id AND t >= day_start AND t < day_end GROUP BY ALL),
  i AS (SELECT stay_id, day_number, max(p) AS infused FROM d JOIN inf ON inf.hadm_id = d.hadm_id AND s < day_end AND e > day_start GROUP BY ALL),
  f AS (SELECT stay_id, day_number, hadm_id, day_start, CASE WHEN support IS NULL AND ox > 2 THEN 2 ELSE ox END AS respiration, coagulation, liver,
               greatest(map, infused) AS cardiovascular, cns, renal
        FROM d LEFT JOIN w USING (stay_id, day_number) LEFT JOIN i USING (stay_id, day_number))
SELECT *, coalesce(respiration, 0) + coalesce(coagulation, 0) + coalesce(liver, 0) + coalesce(cardiovascular, 0) + coalesce(cns, 0)
          + coalesce(renal, 0) AS total
FROM f
