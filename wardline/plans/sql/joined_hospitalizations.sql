-- Admissions of a patient that lie at most six hours apart, as joined hospitalizations.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH a AS (SELECT subject_id, hadm_id, admittime AS s, greatest(admittime, dischtime) AS e FROM admissions),
  r AS (SELECT *, max(e) OVER (PARTITION BY subject_id ORDER BY s, hadm_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM a),
  n AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR s > reached + INTERVAL 6 HOUR) OVER (PARTITION BY subject_id ORDER BY s, hadm_id) AS g FROM r),
  c AS (SELECT subject_id, g, arg_min(hadm_id, (s, hadm_id)) AS first_id, count(*) AS n_joined, min(s) AS joined_start, max(e) AS joined_end
        FROM n GROUP BY subject_id, g),
  d AS (SELECT *, date_diff('microsecond', joined_end, lead(joined_start) OVER (PARTITION BY subject_id ORDER BY g)) / 8.64e10 AS days_to_next FROM c)
SELECT CAST(n.subject_id AS VARCHAR) AS patient_id, CAST(hadm_id AS VARCHAR) AS hospitalization_id,
       CAST(first_id AS VARCHAR) AS hospitalization_joined_id, n_joined, joined_start, joined_end, days_to_next
FROM n JOIN d ON n.subject_id = d.subject_id AND n.g = d.g
