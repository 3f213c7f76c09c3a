-- The 20 most charted items with rank and label.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH c AS (SELECT itemid, count(*) AS n FROM chartevents GROUP BY itemid),
  r AS (SELECT itemid, n, row_number() OVER (ORDER BY n DESC, itemid) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.itemid, d.label, CAST(r.n AS BIGINT) AS n_rows
FROM r LEFT JOIN d_items d ON r.itemid = d.itemid WHERE r.rank <= 20
