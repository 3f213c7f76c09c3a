-- Blood lab items whose label contains 'calcium' (any case) and that have results.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH items AS (SELECT itemid, label, fluid, category FROM d_labitems
               WHERE lower(label) LIKE '%calcium%' AND fluid = 'Blood'),
  st AS (SELECT itemid, count(*) AS n_rows, min(valuenum) AS value_min, max(valuenum) AS value_max,
                round(CAST(avg(CAST(valuenum AS DECIMAL(38, 10))) AS DOUBLE), 2) AS value_mean
         FROM labevents WHERE itemid IN (SELECT itemid FROM items) GROUP BY itemid),
  u AS (SELECT itemid, valueuom, count(*) AS n FROM labevents
        WHERE itemid IN (SELECT itemid FROM items) AND valueuom IS NOT NULL GROUP BY itemid, valueuom),
  us AS (SELECT itemid, string_agg(valueuom || ': ' || n, ', ' ORDER BY n DESC, valueuom) AS unit_counts,
                arg_min(valueuom, (-n, valueuom)) AS dominant_unit
         FROM u GROUP BY itemid)
SELECT i.itemid, i.label, i.fluid, i.category, CAST(st.n_rows AS BIGINT) AS n_rows, st.value_min, st.value_max,
       st.value_mean, us.unit_counts, us.dominant_unit
FROM items i JOIN st ON i.itemid = st.itemid LEFT JOIN us ON i.itemid = us.itemid
