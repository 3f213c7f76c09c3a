-- Numbers stated in the comments of lab results without a number.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT labevent_id, itemid, comments, CASE WHEN comments IS NULL THEN NULL WHEN lower(comments) LIKE '%ptt%' AND lower(comments) LIKE '%unable%' THEN TRY_CAST(NULLIF(regexp_extract(comments, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) WHEN lower(comments) LIKE '%not done%' OR lower(comments) LIKE '%unable%' THEN NULL ELSE TRY_CAST(NULLIF(regexp_extract(comments, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE) END AS recovered_value
FROM labevents WHERE valuenum IS NULL
