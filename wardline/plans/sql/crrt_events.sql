-- Chart rows of the continuous renal replacement items with their variable names.
-- Independent statement of the result, for tests: DuckDB over the source tables as views.
WITH it AS (SELECT itemid, category FROM code_map
            WHERE sheet = 'dialysis' AND itemid IS NOT NULL AND subcategory = 'crrt' AND category IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sheet_row DESC) = 1)
SELECT c.hadm_id, c.stay_id, c.charttime, c.itemid, it.category AS crrt_variable, c.value, c.valuenum
FROM chartevents c JOIN it ON c.itemid = it.itemid
