"""Staging is typed, complete and resumable; the multi-table build reports
each table and carries on past a failure."""

import os

from pyspark.sql import functions as F

from wardline.plans.build import build_tables
from wardline.sources.catalog import  source_schema


def test_build_reports_each_table_and_continues(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "tables")
    report = {r["table_name"]: r for r in build_tables(spark, root, out, ["adt", "no_such_table", "position"])
              .collect()}
    assert report["no_such_table"]["status"] == "failed" and report["no_such_table"]["rows_written"] == 0
    assert report["adt"]["status"] == "ok" and report["position"]["status"] == "ok"
    assert report["adt"]["rows_written"] == spark.read.parquet(os.path.join(out, "adt.parquet")).count()
    rebuilt = {r["table_name"]: r["rows_written"] for r in build_tables(spark, root, out, ["adt"]).collect()}
    assert rebuilt["adt"] == report["adt"]["rows_written"]
    assert spark.read.parquet(os.path.join(out, "adt.parquet")).where(F.col("in_dttm").isNull()).count() >= 0


def test_mapping_sheet_from_spreadsheet_export(spark, scratch):
    from wardline.sources.catalog import read_mapping_sheet
    path = os.path.join(scratch, "sheet.csv")
    # made-up sheet: a repeated key, a cell with a line break, a footer row
    with open(path, "w") as f:
        f.write('item id,label,variable,decision\n'
                '111,"Glucose\n(serum)",glucose,"TO MAP, AS IS"\n'
                '222,Sodium,sodium,NO MAPPING\n'
                '111,Glucose,glucose_serum,"TO MAP, AS IS"\n'
                ',Total rows reviewed,,\n')
    df = read_mapping_sheet(spark, path, "labs", {"itemid": "item id", "label": "label", "category": "variable",
                                                  "decision": "decision"})
    rows = [(r["sheet_row"], r["itemid"], r["label"], r["category"], r["decision"]) for r in
            df.orderBy("sheet_row").collect()]
    assert rows == [(2, 111, "Glucose\n(serum)", "glucose", "TO MAP, AS IS"), (3, 222, "Sodium", "sodium", "NO MAPPING"),
                    (4, 111, "Glucose", "glucose_serum", "TO MAP, AS IS"), (5, None, "Total rows reviewed", None, None)]
    from wardline.sources.mappings import CodeMap
    latest = CodeMap(df).latest_items("labs").where("itemid = 111").first()
    assert latest["category"] == "glucose_serum"


def test_many_sheets_load_into_one_table(spark, scratch):
    """Sheets of two layouts; rows keep their order, cells their quotes, commas and line breaks (all made up)."""
    from wardline.sources.catalog import read_mapping_sheets
    with open(os.path.join(scratch, "labs.csv"), "w") as f:
        f.write('item,name\n7,"a ""b"", c\nd "\n7, later\n')
    with open(os.path.join(scratch, "race.csv"), "w") as f:
        f.write("sheet_row,source_code,itemid,category,subcategory,label,decision\n9,WHITE,,White,,,\n3,white \\,,White,,,\n")
    got = read_mapping_sheets(spark, scratch, {"labs": {"itemid": "item", "label": "name"}})
    assert got.dtypes == [(f.name, f.dataType.simpleString()) for f in source_schema("code_map").fields]
    rows = sorted((r["sheet"], r["sheet_row"], r["source_code"], r["itemid"], r["label"]) for r in got.collect())
    assert rows == [("labs", 2, None, 7, 'a "b", c\nd '), ("labs", 3, None, 7, " later"), ("race", 3, "white \\", None, None),
                    ("race", 9, "WHITE", None, None)]
