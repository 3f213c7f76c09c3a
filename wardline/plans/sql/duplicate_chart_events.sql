-- Chart rows whose stay, item and charting time repeat, with group size.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY stay_id, itemid, charttime) AS group_rows FROM chartevents)
WHERE group_rows > 1
