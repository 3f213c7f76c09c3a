-- Profile of every infusion item.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH d AS (SELECT itemid, label FROM d_items WHERE linksto = 'inputevents'),
  st AS (SELECT itemid, count(*) AS n_rows, min(rate) AS rate_min, median(rate) AS rate_median, max(rate) AS rate_max,
                min(amount) AS amount_min, median(amount) AS amount_median, max(amount) AS amount_max
         FROM inputevents WHERE itemid IN (SELECT itemid FROM d) GROUP BY itemid),
  f_amountuom AS (SELECT itemid, string_agg(amountuom || ': ' || k, ', ' ORDER BY k DESC, amountuom) AS s FROM (SELECT itemid, amountuom, count(*) AS k FROM inputevents WHERE itemid IN (SELECT itemid FROM d) AND amountuom IS NOT NULL AND amountuom <> '' GROUP BY itemid, amountuom) GROUP BY itemid),
  f_rateuom AS (SELECT itemid, string_agg(rateuom || ': ' || k, ', ' ORDER BY k DESC, rateuom) AS s FROM (SELECT itemid, rateuom, count(*) AS k FROM inputevents WHERE itemid IN (SELECT itemid FROM d) AND rateuom IS NOT NULL AND rateuom <> '' GROUP BY itemid, rateuom) GROUP BY itemid),
  f_ordercategoryname AS (SELECT itemid, string_agg(ordercategoryname || ': ' || k, ', ' ORDER BY k DESC, ordercategoryname) AS s FROM (SELECT itemid, ordercategoryname, count(*) AS k FROM inputevents WHERE itemid IN (SELECT itemid FROM d) AND ordercategoryname IS NOT NULL AND ordercategoryname <> '' GROUP BY itemid, ordercategoryname) GROUP BY itemid),
  f_secondaryordercategoryname AS (SELECT itemid, string_agg(secondaryordercategoryname || ': ' || k, ', ' ORDER BY k DESC, secondaryordercategoryname) AS s FROM (SELECT itemid, secondaryordercategoryname, count(*) AS k FROM inputevents WHERE itemid IN (SELECT itemid FROM d) AND secondaryordercategoryname IS NOT NULL AND secondaryordercategoryname <> '' GROUP BY itemid, secondaryordercategoryname) GROUP BY itemid),
  f_ordercategorydescription AS (SELECT itemid, string_agg(ordercategorydescription || ': ' || k, ', ' ORDER BY k DESC, ordercategorydescription) AS s FROM (SELECT itemid, ordercategorydescription, count(*) AS k FROM inputevents WHERE itemid IN (SELECT itemid FROM d) AND ordercategorydescription IS NOT NULL AND ordercategorydescription <> '' GROUP BY itemid, ordercategorydescription) GROUP BY itemid)
SELECT d.itemid, d.label, CAST(coalesce(st.n_rows, 0) AS BIGINT) AS n_rows, st.rate_min, st.rate_median, st.rate_max,
       st.amount_min, st.amount_median, st.amount_max, f_amountuom.s AS amountuom_counts, f_rateuom.s AS rateuom_counts, f_ordercategoryname.s AS ordercategoryname_counts, f_secondaryordercategoryname.s AS secondaryordercategoryname_counts, f_ordercategorydescription.s AS ordercategorydescription_counts
FROM d LEFT JOIN st ON d.itemid = st.itemid LEFT JOIN f_amountuom ON d.itemid = f_amountuom.itemid LEFT JOIN f_rateuom ON d.itemid = f_rateuom.itemid LEFT JOIN f_ordercategoryname ON d.itemid = f_ordercategoryname.itemid LEFT JOIN f_secondaryordercategoryname ON d.itemid = f_secondaryordercategoryname.itemid LEFT JOIN f_ordercategorydescription ON d.itemid = f_ordercategorydescription.itemid
