-- Real calendar years of each admission.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT a.hadm_id, a.subject_id,
       CASE WHEN regexp_full_match(substr(p.anchor_year_group, 1, 4), '[0-9]{4}')
            THEN CAST(substr(p.anchor_year_group, 1, 4) AS INTEGER) + year(a.admittime) - p.anchor_year END AS real_year_start,
       CASE WHEN regexp_full_match(substr(p.anchor_year_group, 1, 4), '[0-9]{4}')
            THEN CAST(substr(p.anchor_year_group, 1, 4) AS INTEGER) + year(a.admittime) - p.anchor_year + 2 END AS real_year_end
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
