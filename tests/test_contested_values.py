"""Hand-worked rows for cases that a test against the query's own rules would miss."""

import gzip
import os

from pyspark.sql import functions as F

from tests.tables import code_map, table, ts
from wardline.functions.clinical import is_decimal_text, leading_score
from wardline.plans.assessments import gcs_scores
from wardline.plans.intervals import interval_coverage
from wardline.sources.catalog import read_source
from wardline.sources.events import ItemDictionary
from wardline.sources.mappings import CodeMap


def test_coma_scores_only_for_stays_with_an_admission_and_once_per_stay(spark):
    codes = CodeMap(code_map(spark, [("assessment", 1, None, 920001, "gcs_motor", None, "Motor", None)]))
    chart = table(spark, "chartevents", [dict(stay_id=s, itemid=920001, charttime=ts("2030-01-05 08:00:00"), valuenum=4.0) for s in (1, 2)])
    stays = table(spark, "icustays", [dict(stay_id=1, hadm_id=None), dict(stay_id=2, hadm_id=20), dict(stay_id=2, hadm_id=20)])
    rows = gcs_scores(chart, stays, codes).collect()
    assert len(rows) == 4 and {r["hospitalization_id"] for r in rows} == {"20"}


def test_tables_beyond_their_ceilings_give_the_same_items(spark, data_root):
    sheets = read_source(spark, os.path.join(data_root, "sf0.001"), "code_map")
    items = read_source(spark, os.path.join(data_root, "sf0.001"), "d_items")
    small, large = CodeMap(sheets), CodeMap(sheets, max_rows=1)
    assert small.item_ids("labs") == large.item_ids("labs") and small.source_codes("race") == large.source_codes("race")
    ids = CodeMap(sheets).item_ids("resp")
    small, large = ItemDictionary(items), ItemDictionary(items, max_rows=1)
    assert small.routes(ids) == large.routes(ids)
    assert small.ids_where(F.col("param_type") == "Text") == large.ids_where(F.col("param_type") == "Text")


def test_only_numbers_are_scores(spark):
    texts = ["-2 Light sedation", "+1 Anxious", "0  Alert", "Infusing", "Nan", "1d later", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(leading_score(F.col("t")).alias("s"))
    assert [r["s"] for r in frame.collect()] == [-2.0, 1.0, 0.0, None, None, None, None]


def test_a_line_break_after_a_number_is_not_a_number(spark):
    frame = spark.createDataFrame([("5",), (" 5.5 ",), ("5\n",)], "t string").select(is_decimal_text(F.col("t")).alias("n"))
    assert [r["n"] for r in frame.collect()] == [True, True, False]


def test_coverage_without_chart_rows_counts_zero_points(spark):
    procedures = table(spark, "procedureevents", [dict(orderid=1, hadm_id=1, itemid=7, starttime=ts("2030-01-01 00:00:00"),
                                                       endtime=ts("2030-01-01 05:00:00"))])
    row = interval_coverage(procedures, table(spark, "chartevents", []), [7], [8]).first()
    assert row["intervals"] == 1 and row["points"] == 0
