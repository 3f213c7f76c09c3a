"""Patient, hospitalization and transfer tables, and demographic checks.

Builders take source DataFrames and a :class:`CodeMap`; the ``*_job``
functions read them from a folder of source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.time import local_to_utc
from wardline.operators.dedup import prefer_informative
from wardline.operators.joins import guard_unique
from wardline.plans.schemas import conform_output, id_text
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap

# Sex codes of the source and their standard categories.
SEX_CATEGORIES = {"M": "Male", "F": "Female"}
# Race and ethnicity categories that carry no information.
PLACEHOLDER_CATEGORIES = ("Other", "Unknown")
UNKNOWN = "Unknown"


def sex_category(gender) -> "F.Column":
    g = F.col(gender) if isinstance(gender, str) else gender
    expr = F.lit(None).cast("string")
    for code, cat in reversed(list(SEX_CATEGORIES.items())):
        expr = F.when(g == F.lit(code), F.lit(cat)).otherwise(expr)
    return expr


def admissions_with_race(admissions: DataFrame, codes: CodeMap) -> DataFrame:
    """Admissions with race and ethnicity categories of their race text.

    Exact text match against the race sheet (latest row wins); a null race
    text is Unknown for both; unmatched text gives nulls.
    """
    mapped = codes.lookup(admissions, "race", "race",
                          {"_race_cat": "category", "_eth_cat": "subcategory"})
    is_null = F.col("race").isNull()
    return (mapped
            .withColumn("race_category", F.when(is_null, F.lit(UNKNOWN)).otherwise(F.col("_race_cat")))
            .withColumn("ethnicity_category", F.when(is_null, F.lit(UNKNOWN)).otherwise(F.col("_eth_cat")))
            .drop("_race_cat", "_eth_cat"))


def build_patient(patients: DataFrame, admissions: DataFrame, codes: CodeMap) -> DataFrame:
    """One row per patient found in patients or admissions.

    Race text is chosen across a patient's admissions: most admissions first,
    then informative (not both categories placeholders), then the latest
    admission. Death time is the earliest recorded in-hospital death.
    """
    sex = guard_unique(patients.select("subject_id", F.col("gender").alias("sex_name")),
                       ["subject_id"], "patient sex part")
    adm = admissions_with_race(
        admissions.select("subject_id", "admittime", "deathtime", "race"), codes)
    uninformative = F.coalesce(
        F.col("race_category").isin(*PLACEHOLDER_CATEGORIES)
        & F.col("ethnicity_category").isin(*PLACEHOLDER_CATEGORIES), F.lit(False))
    per_text = (adm.groupBy("subject_id", "race")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.max("admittime").alias("_latest"),
                     F.min("deathtime").alias("_death"),
                     F.first("race_category").alias("race_category"),
                     F.first("ethnicity_category").alias("ethnicity_category"),
                     F.max(uninformative.cast("int")).alias("_uninfo")))
    choice = F.struct(F.col("_n"), (1 - F.col("_uninfo")).alias("_inf"), F.col("_latest"), F.col("race"))
    chosen = F.struct("race", "race_category", "ethnicity_category")
    race = (per_text.groupBy("subject_id")
            .agg(F.max_by(chosen, choice).alias("_c"), F.min("_death").alias("_death"))
            .select("subject_id", F.col("_c.race").alias("race_name"),
                    F.col("_c.race_category").alias("race_category"),
                    F.col("_c.ethnicity_category").alias("ethnicity_category"),
                    "_death"))
    joined = sex.join(race, "subject_id", "full")
    out = joined.select(
        id_text("subject_id").alias("patient_id"),
        "race_name", "race_category",
        F.col("race_name").alias("ethnicity_name"), "ethnicity_category",
        "sex_name", sex_category("sex_name").alias("sex_category"),
        local_to_utc("_death").alias("death_dttm"),
    )
    return conform_output(out, "patient")


def build_hospitalization(admissions: DataFrame, patients: DataFrame, codes: CodeMap) -> DataFrame:
    """One row per admission: UTC times, age at admission, discharge category."""
    pat = patients.select(F.col("subject_id").alias("_p_subject"), "anchor_age", "anchor_year")
    adm = admissions.join(pat, admissions["subject_id"] == pat["_p_subject"], "left")
    adm = codes.lookup(adm, "discharge_location", "discharge", {"_disc_cat": "category"})
    age = (F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")).cast("long")
    out = adm.select(
        id_text("subject_id").alias("patient_id"),
        id_text("hadm_id").alias("hospitalization_id"),
        local_to_utc("admittime").alias("admission_dttm"),
        local_to_utc("dischtime").alias("discharge_dttm"),
        age.alias("age_at_admission"),
        F.col("admission_type").alias("admission_type_name"),
        F.col("discharge_location").alias("discharge_name"),
        F.when(F.col("discharge_location").isNull(), F.lit("Missing"))
         .otherwise(F.col("_disc_cat")).alias("discharge_category"),
    )
    return conform_output(out, "hospitalization")


def build_adt(transfers: DataFrame, codes: CodeMap) -> DataFrame:
    """One row per stay in a location with an admission; ``UNKNOWN`` units dropped."""
    kept = transfers.where(F.col("hadm_id").isNotNull() & ~F.col("careunit").eqNullSafe(F.lit("UNKNOWN")))
    mapped = codes.lookup(kept, "careunit", "careunit", {"location_category": "category"})
    out = mapped.select(
        id_text("subject_id").alias("patient_id"),
        id_text("hadm_id").alias("hospitalization_id"),
        local_to_utc("intime").alias("in_dttm"),
        local_to_utc("outtime").alias("out_dttm"),
        F.col("careunit").alias("location_name"),
        "location_category",
    )
    return conform_output(out, "adt")


def encounter_demographics(admissions: DataFrame, patients: DataFrame, codes: CodeMap) -> DataFrame:
    """Race, ethnicity and sex per hospitalization (admissions of known patients)."""
    pat = patients.select(F.col("subject_id").alias("_p_subject"), "gender")
    adm = admissions.select("hadm_id", "subject_id", "race")
    joined = adm.join(pat, adm["subject_id"] == pat["_p_subject"], "inner")
    mapped = codes.lookup(joined, "race", "race", {"race_category": "category",
                                                    "ethnicity_category": "subcategory"})
    out = mapped.select(id_text("hadm_id").alias("hospitalization_id"),
                        id_text("subject_id").alias("patient_id"),
                        "race_category", "ethnicity_category",
                        sex_category("gender").alias("sex_category"))
    return out


def real_year_range(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Real calendar years of each admission, from the anchor year and real year group."""
    pat = patients.select(F.col("subject_id").alias("_p_subject"), "anchor_year", "anchor_year_group")
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    j = adm.join(pat, adm["subject_id"] == pat["_p_subject"], "inner")
    head = F.substring(F.col("anchor_year_group"), 1, 4)
    start = F.when(head.rlike("^[0-9]{4}$"), head.cast("int") + F.year("admittime") - F.col("anchor_year"))
    return j.select("hadm_id", "subject_id", start.cast("int").alias("real_year_start"),
                    (start + 2).cast("int").alias("real_year_end"))


def race_text_counts(admissions: DataFrame) -> DataFrame:
    """Per subject the number of distinct non-null race texts (exact text)."""
    pairs = admissions.where(F.col("race").isNotNull()).select("subject_id", "race").distinct()
    return pairs.groupBy("subject_id").agg(F.count(F.lit(1)).alias("distinct_races"))


def race_inconsistency(admissions: DataFrame) -> DataFrame:
    """Admissions of patients whose race text differs between admissions."""
    conflicted = race_text_counts(admissions).where(F.col("distinct_races") >= 2)
    return (admissions.select("subject_id", "hadm_id", "race")
            .join(conflicted, "subject_id", "inner")
            .select("subject_id", "hadm_id", "race", "distinct_races"))


def race_inconsistency_summary(admissions: DataFrame) -> DataFrame:
    """Admitted patients, those with conflicting race texts, and their share."""
    per_subject = (admissions.groupBy("subject_id")
                   .agg(F.count_distinct("race").alias("_k")))
    return per_subject.agg(
        F.count(F.lit(1)).cast("long").alias("total_patients"),
        F.count_if(F.col("_k") >= 2).cast("long").alias("inconsistent_patients"),
    ).select("total_patients", "inconsistent_patients",
             F.try_divide(F.col("inconsistent_patients").cast("double"),
                          F.col("total_patients").cast("double")).alias("inconsistent_share"))


def race_prefer_informative(admissions: DataFrame, codes: CodeMap) -> DataFrame:
    """Race categories per patient, placeholders dropped unless they are all there is."""
    adm = admissions_with_race(admissions.select("subject_id", "race"), codes)
    return prefer_informative(adm, ["subject_id"], "race_category", PLACEHOLDER_CATEGORIES)


def careunit_frequencies(transfers: DataFrame) -> DataFrame:
    """Frequency of each care-unit text, nulls as their own value, with its share."""
    counts = transfers.groupBy("careunit").agg(F.count(F.lit(1)).alias("n_rows"))
    total = transfers.count()
    share = F.col("n_rows").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select("careunit", "n_rows", share.alias("share"))


# -- jobs over a folder of source tables ------------------------------------------

def build_patient_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return build_patient(s.patients, s.admissions, CodeMap(s.code_map))


def build_hospitalization_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return build_hospitalization(s.admissions, s.patients, CodeMap(s.code_map))


def build_adt_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return build_adt(s.transfers, CodeMap(s.code_map))


def encounter_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return encounter_demographics(s.admissions, s.patients, CodeMap(s.code_map))


def real_year_range_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return real_year_range(s.admissions, s.patients)


def race_inconsistency_job(spark: SparkSession, root: str) -> DataFrame:
    return race_inconsistency(Sources(spark, root).admissions)


def race_inconsistency_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return race_inconsistency_summary(Sources(spark, root).admissions)


def race_prefer_informative_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return race_prefer_informative(s.admissions, CodeMap(s.code_map))


def careunit_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    return careunit_frequencies(Sources(spark, root).transfers)

