-- Vasopressor dose as norepinephrine equivalents, one row per period between changes.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH m AS (SELECT itemid, category FROM code_map
           WHERE sheet = 'meds' AND itemid IS NOT NULL
             AND (decision IS NULL OR decision NOT IN ('NO MAPPING', 'UNSURE', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'TO MAP, ELSEWHERE'))
           QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1),
  f(med, uom, factor) AS (VALUES ('norepinephrine', 'mcg/kg/min', 1.0), ('epinephrine', 'mcg/kg/min', 1.0),
                                 ('phenylephrine', 'mcg/kg/min', 0.1), ('dopamine', 'mcg/kg/min', 0.01), ('vasopressin', 'units/min', 2.5)),
  i AS (SELECT DISTINCT hadm_id, orderid, starttime AS s, endtime AS e, rate * factor AS dose
        FROM inputevents JOIN m USING (itemid) JOIN f ON category = med AND rateuom = uom
        WHERE rate > 0 AND NOT isnan(rate) AND endtime > starttime AND ordercategoryname IS DISTINCT FROM '05-Med Bolus'
          AND ordercategorydescription IS DISTINCT FROM 'Drug Push'),
  t AS (SELECT hadm_id, s AS t FROM i UNION SELECT hadm_id, e FROM i),
  p AS (SELECT hadm_id, t AS period_start, lead(t) OVER (PARTITION BY hadm_id ORDER BY t) AS period_end FROM t)
SELECT p.hadm_id, period_start, period_end, sum(dose) AS dose, count(*) AS n_infusions
FROM p JOIN i ON i.hadm_id = p.hadm_id AND s <= period_start AND e > period_start
GROUP BY ALL
