-- Lab results whose text value is not a decimal number.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
SELECT labevent_id, itemid, value, valuenum, comments FROM labevents
WHERE value IS NOT NULL
  AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
