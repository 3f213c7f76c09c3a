"""Declared schemas of the raw source tables and a reader that applies them.

Times are zone-less microsecond timestamps holding US/Eastern wall-clock time,
so they are read as ``TIMESTAMP_NTZ``. Reading through :func:`read_source`
selects the declared columns with their declared types; a cast to the type a
column already has is removed by the optimizer, so filters on ``itemid`` and
friends still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from wardline.session import folder_entries

SOURCE_DDL: dict[str, str] = {
    "patients": "subject_id BIGINT, gender STRING, anchor_age INT, anchor_year INT, "
                "anchor_year_group STRING",
    "admissions": "hadm_id BIGINT, subject_id BIGINT, admittime TIMESTAMP_NTZ, "
                  "dischtime TIMESTAMP_NTZ, deathtime TIMESTAMP_NTZ, admission_type STRING, "
                  "discharge_location STRING, race STRING, language STRING",
    "icustays": "stay_id BIGINT, subject_id BIGINT, hadm_id BIGINT, first_careunit STRING, "
                "intime TIMESTAMP_NTZ, outtime TIMESTAMP_NTZ",
    "transfers": "transfer_id BIGINT, subject_id BIGINT, hadm_id BIGINT, eventtype STRING, "
                 "careunit STRING, intime TIMESTAMP_NTZ, outtime TIMESTAMP_NTZ",
    "d_items": "itemid BIGINT, label STRING, abbreviation STRING, linksto STRING, "
               "category STRING, unitname STRING, param_type STRING",
    "d_labitems": "itemid BIGINT, label STRING, fluid STRING, category STRING",
    "code_map": "sheet STRING, sheet_row INT, source_code STRING, itemid BIGINT, "
                "category STRING, subcategory STRING, label STRING, decision STRING",
    "chartevents": "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, itemid BIGINT, "
                   "charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, value STRING, "
                   "valuenum DOUBLE, valueuom STRING",
    "labevents": "labevent_id BIGINT, subject_id BIGINT, hadm_id BIGINT, itemid BIGINT, "
                 "charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, value STRING, "
                 "valuenum DOUBLE, valueuom STRING, flag STRING, comments STRING",
    "inputevents": "orderid BIGINT, linkorderid BIGINT, subject_id BIGINT, hadm_id BIGINT, "
                   "stay_id BIGINT, itemid BIGINT, starttime TIMESTAMP_NTZ, "
                   "endtime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, amount DOUBLE, "
                   "amountuom STRING, rate DOUBLE, rateuom STRING, ordercategoryname STRING, "
                   "secondaryordercategoryname STRING, ordercategorydescription STRING, "
                   "statusdescription STRING, patientweight DOUBLE",
    "procedureevents": "orderid BIGINT, subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, "
                       "itemid BIGINT, starttime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, "
                       "storetime TIMESTAMP_NTZ, value DOUBLE, valueuom STRING, "
                       "statusdescription STRING",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Delivered apart from the source tables, and read by the item catalogue only.
SUPPLEMENT_DDL: dict[str, str] = {
    "d_items_added": SOURCE_DDL["d_items"],
    "datetimeevents": "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, itemid BIGINT, charttime TIMESTAMP_NTZ, "
                      "storetime TIMESTAMP_NTZ, value TIMESTAMP_NTZ, valueuom STRING",
    "ingredientevents": "orderid BIGINT, linkorderid BIGINT, subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, "
                        "itemid BIGINT, starttime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, "
                        "amount DOUBLE, amountuom STRING, rate DOUBLE, rateuom STRING, statusdescription STRING",
}
TABLE_DDL = SOURCE_DDL | SUPPLEMENT_DDL


def source_schema(name: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    if name not in TABLE_DDL:
        raise KeyError(f"unknown source table: {name}")
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(root: str, name: str) -> str:
    """Location of a table under a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: StructType, nan_to_null: bool = True) -> DataFrame:
    """Select ``schema``'s columns in order with their declared types.

    Missing columns become typed nulls, and so does text that does not read as
    its column's type. Floating-point NaN is read as NULL, so
    that missing measurements behave as missing everywhere downstream.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).try_cast(field.dataType)
            if nan_to_null and isinstance(field.dataType, DoubleType):
                c = F.nanvl(c, F.lit(None).cast("double"))
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, root: str, name: str, nan_to_null: bool = True) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return conform_to_schema(df, source_schema(name), nan_to_null)


def csv_path(root: str, name: str, compressed: bool = True) -> str:
    """Location of a raw export: ``<name>.csv.gz`` (or ``<name>.csv``)."""
    return f"{root.rstrip('/')}/{name}.csv{'.gz' if compressed else ''}"


def read_source_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export (with header) of a source table with its declared
    schema; times are read as zone-less values. Quoted cells may hold commas,
    doubled quotes and line breaks. A damaged row fails the read instead of
    losing data. Gzip files are not splittable, so each file is one task until
    the data is repartitioned."""
    schema = source_schema(name)
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .option("multiLine", True).option("escape", '"')
          .option("mode", "FAILFAST")
          .csv(path))
    return conform_to_schema(df, schema, nan_to_null=False)


def read_mapping_sheet(spark: SparkSession, path: str, sheet: str, columns: dict[str, str],
                       first_row: int = 2) -> DataFrame:
    """Load a mapping spreadsheet exported as CSV into the code-map layout.

    ``columns`` maps code-map columns (``source_code``, ``itemid``,
    ``category``, ``subcategory``, ``label``, ``decision``) to the sheet's
    header names. Cells may span lines; footer rows with only a label stay
    (they have no key and match nothing). ``sheet_row`` comes from ``columns`` or
    numbers rows in file order from ``first_row`` (the row after the header); a
    multi-line CSV file is read by one task, so the increasing id follows the file.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .csv(path))
    mapped = raw.select(*[F.col(f"`{src}`").alias(dst) for dst, src in columns.items()],
                        F.monotonically_increasing_id().alias("_pos"))
    order = F.row_number().over(Window.orderBy("_pos"))
    out = mapped.withColumn("sheet", F.lit(sheet))
    if "sheet_row" not in columns:
        out = out.withColumn("sheet_row", (order + first_row - 1).cast("int"))
    if "itemid" in columns:
        out = out.withColumn("itemid", F.col("itemid").try_cast("bigint"))
    return conform_to_schema(out, source_schema("code_map"))


def read_mapping_sheets(spark: SparkSession, folder: str, layouts: Mapping[str, dict[str, str]] | None = None) -> DataFrame:
    """Load every ``<sheet>.csv`` or ``<sheet>.csv.gz`` of a folder into one code-map table.

    ``layouts`` gives the columns of a sheet (see :func:`read_mapping_sheet`) where
    its header differs from the code map's own column names.
    """
    same = {f.name: f.name for f in source_schema("code_map").fields if f.name != "sheet"}
    sheets = [read_mapping_sheet(spark, f"{folder}/{name}", name.split(".csv")[0], (layouts or {}).get(name.split(".csv")[0], same))
              for name in folder_entries(spark, folder)]
    return reduce(DataFrame.unionByName, sheets)


class Sources:
    """Lazy access to the source tables of one folder: ``Sources(spark, root).chartevents``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL:
            return self.table(name)
        raise AttributeError(name)
