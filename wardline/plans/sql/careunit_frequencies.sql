-- Frequency and share of each care-unit text, nulls included.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT careunit, CAST(count(*) AS BIGINT) AS n_rows, count(*) / (SELECT count(*) FROM transfers) AS share
FROM transfers GROUP BY careunit
