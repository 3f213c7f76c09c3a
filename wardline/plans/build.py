"""Build the standard tables from a folder of source tables.

Each chosen table is built and written in turn, replacing any earlier copy;
a failure of one table is recorded and the others still run. Optionally the
sources are staged first (typed and sorted copies) and the tables are built
from the staged copies.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.assessments import build_patient_assessments
from wardline.plans.encounters import build_adt, build_hospitalization, build_patient
from wardline.plans.labs import build_labs
from wardline.plans.medications import build_medication_admin_continuous
from wardline.plans.position import build_position
from wardline.plans.respiratory import build_respiratory_support
from wardline.plans.schemas import STANDARD_TABLES
from wardline.plans.vitals import build_vitals
from wardline.session import own_shared, scratch_path
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap
from wardline.sources.staging import stage_source_tables, write_table

log = logging.getLogger(__name__)

BUILD_REPORT_DDL = "table_name STRING, status STRING, rows_written BIGINT"

BUILDERS: dict[str, Callable[[Sources, CodeMap], DataFrame]] = {
    "patient": lambda s, c: build_patient(s.patients, s.admissions, c),
    "hospitalization": lambda s, c: build_hospitalization(s.admissions, s.patients, c),
    "adt": lambda s, c: build_adt(s.transfers, c),
    "vitals": lambda s, c: build_vitals(s.chartevents, c),
    "labs": lambda s, c: build_labs(s.labevents, s.chartevents, c),
    "patient_assessments": lambda s, c: build_patient_assessments(s.chartevents, s.icustays, c),
    "respiratory_support": lambda s, c: build_respiratory_support(s.chartevents, s.procedureevents, c),
    "medication_admin_continuous": lambda s, c: build_medication_admin_continuous(s.inputevents, s.d_items, c),
    "position": lambda s, c: build_position(s.chartevents, c),
}


def build_tables(spark: SparkSession, source_root: str, output_root: str,
                 tables: Sequence[str] = STANDARD_TABLES, stage: bool = False,
                 restage: bool = False) -> DataFrame:
    """Build and write the chosen tables to ``<output_root>/<table>.parquet``.

    Returns one row per table: table_name, status ('ok' or 'failed') and
    rows_written (0 when failed). ``stage`` builds from typed copies of the
    sources, made once; ``restage`` makes them again, for changed sources.
    """
    root = source_root
    if stage:
        root = f"{output_root.rstrip('/')}/_staged"
        stage_source_tables(spark, source_root, root, overwrite=restage)
    sources = Sources(spark, root)
    codes = CodeMap(sources.code_map)
    report = []
    for name in tables:
        path = f"{output_root.rstrip('/')}/{name}.parquet"
        try:
            if name not in BUILDERS:
                raise KeyError(f"unknown table {name}")
            with own_shared():
                write_table(BUILDERS[name](sources, codes), path)
            report.append((name, "ok", spark.read.parquet(path).count()))
        except Exception:
            log.exception("building %s failed", name)
            report.append((name, "failed", 0))
    return spark.createDataFrame(report, BUILD_REPORT_DDL)


def build_all_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Build all nine tables into a fresh folder under the shared checkpoint root."""
    return build_tables(spark, root, scratch_path(spark, "standard-tables"))


def stage_source_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage all source tables into a fresh folder under the shared checkpoint root."""
    return stage_source_tables(spark, root, scratch_path(spark, "staged-sources"))
