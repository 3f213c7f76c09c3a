"""Validation of the built standard tables.

Validation is a separate query over a built table: it reports every rule
(never stopping at the first failure) and never changes or blocks the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.profile import null_profile
from wardline.operators.validate import Rule, TableRule, cross_table_report, failure_cases, validation_report
from wardline.plans.assessments import build_patient_assessments
from wardline.plans.build import BUILDERS
from wardline.plans.labs import build_labs
from wardline.plans.respiratory import build_respiratory_support
from wardline.plans.schemas import output_schema
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap

LAB_REQUIRED = ("hospitalization_id", "lab_collect_dttm", "lab_result_dttm", "lab_name", "lab_category")
RESP_REQUIRED = ("hospitalization_id", "recorded_dttm", "tracheostomy")
# Device categories allowed in the respiratory-support table.
DEVICE_CATEGORIES = ("IMV", "NIPPV", "CPAP", "High Flow NC", "Face Mask", "Trach Collar", "Nasal Cannula",
                     "Other")
# Ventilator mode categories the respiratory-support table must use, all of them.
MODE_CATEGORIES = ("Assist Control-Volume Control", "Pressure Control", "Pressure-Regulated Volume Control",
                   "SIMV", "Pressure Support/CPAP", "Volume Support", "Other", "Blow by")
FIO2_RANGE = (0.2, 1.0)
ASSESSMENT_REQUIRED = ("hospitalization_id", "recorded_dttm", "assessment_name", "assessment_category",
                       "assessment_group")
SBT_CATEGORIES = ("sbt_delivery_pass_fail", "sbt_fail_reason")
SBT_OUTCOMES = ("Pass", "Fail")


def lab_vocabulary(codes: CodeMap) -> list[str]:
    """Allowed lab categories, the keys of the vocabulary sheet."""
    return codes.source_codes("lab_vocab")


def lab_rules(vocabulary: list[str]) -> list[Rule]:
    return [Rule("not_null", c) for c in LAB_REQUIRED] + [Rule("in_set", "lab_category", tuple(vocabulary))]


def validate_labs(labs: DataFrame, codes: CodeMap) -> DataFrame:
    return validation_report(labs, lab_rules(lab_vocabulary(codes)), output_schema("labs"))


def lab_failure_cases(labs: DataFrame, codes: CodeMap) -> DataFrame:
    return failure_cases(labs, lab_rules(lab_vocabulary(codes)),
                         ["hospitalization_id", "lab_collect_dttm", "lab_category"])


def validate_respiratory_support(table: DataFrame) -> DataFrame:
    rules = [Rule("not_null", c) for c in RESP_REQUIRED] + [
        Rule("in_range", "fio2_set", lo=FIO2_RANGE[0], hi=FIO2_RANGE[1]),
        Rule("in_set", "device_category", DEVICE_CATEGORIES),
        Rule("set_equals", "mode_category", MODE_CATEGORIES),
    ]
    return validation_report(table, rules, output_schema("respiratory_support"))


def validate_patient_assessments(table: DataFrame) -> DataFrame:
    sbt_rows = F.col("assessment_category").startswith("sbt_")
    rules = [Rule("not_null", c) for c in ASSESSMENT_REQUIRED] + [
        Rule("set_equals", "assessment_category", SBT_CATEGORIES, where=sbt_rows),
        Rule("set_equals", "categorical_value", SBT_OUTCOMES,
             where=F.col("assessment_category") == F.lit("sbt_delivery_pass_fail")),
    ]
    return validation_report(table, rules, output_schema("patient_assessments"))


LAB_TABLE_PROFILE_COLUMNS = ("lab_collect_dttm", "lab_result_dttm", "lab_name", "lab_value", "lab_value_numeric",
                             "reference_unit")


def lab_table_null_profile(labs: DataFrame) -> DataFrame:
    """Missing count and rate per lab category and column of the built labs table."""
    return null_profile(labs, LAB_TABLE_PROFILE_COLUMNS, ["lab_category"])


# Columns of the labs table that its sources cannot fill.
LAB_ALWAYS_EMPTY = ("lab_order_dttm", "lab_order_name", "lab_order_category", "lab_specimen_name", "lab_specimen_category",
                    "lab_loinc_code")
TABLE_RULES = (
    TableRule("patient", "unique", "patient_id"),
    TableRule("hospitalization", "unique", "hospitalization_id"),
    *(TableRule(t, "reference", "patient_id", "patient") for t in ("hospitalization", "adt")),
    *(TableRule(t, "reference", "hospitalization_id", "hospitalization")
      for t in ("adt", "vitals", "labs", "patient_assessments", "respiratory_support", "position")),
    *(TableRule("labs", "all_null", c) for c in LAB_ALWAYS_EMPTY),
)


def validate_standard_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Check the standard tables (by name) together: repeated keys, ids that the patient or
    hospitalization table lacks, and columns that must stay empty. Reports every rule, changes nothing."""
    return cross_table_report(tables, TABLE_RULES)


# -- jobs -------------------------------------------------------------------------------------

def validate_labs_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    codes = CodeMap(s.code_map)
    return validate_labs(build_labs(s.labevents, s.chartevents, codes), codes)


def lab_failure_cases_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    codes = CodeMap(s.code_map)
    return lab_failure_cases(build_labs(s.labevents, s.chartevents, codes), codes)


def validate_respiratory_support_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return validate_respiratory_support(
        build_respiratory_support(s.chartevents, s.procedureevents, CodeMap(s.code_map)))


def validate_patient_assessments_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return validate_patient_assessments(build_patient_assessments(s.chartevents, s.icustays, CodeMap(s.code_map)))


def lab_table_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return lab_table_null_profile(build_labs(s.labevents, s.chartevents, CodeMap(s.code_map)))


def validate_standard_tables_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    codes = CodeMap(s.code_map)
    return validate_standard_tables({name: BUILDERS[name](s, codes) for name in sorted({r.table for r in TABLE_RULES})})
