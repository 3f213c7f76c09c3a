"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and returns the rows it
keeps with the same columns; the last returns where each piece of text goes in
the training sequences. Between stages the rows are written as Parquet, so a
stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import document_key, read_table, text_version, written
from wardline.llm.decontamination import find_leaks
from wardline.llm.language import UNKNOWN, fit_languages, label_languages
from wardline.llm.packing import VOCABULARY, pack_documents
from wardline.llm.secrets import find_secrets
from wardline.llm.simhash import near_duplicate_groups

REDACTED = "[SECRET]"


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows by a key of id and text, so that repeated ids stay apart and no column name can clash."""
    return docs.select(F.struct(document_key(), text_version()).alias("key"), F.struct("*").alias("row"))


def _texts(docs: DataFrame) -> DataFrame:
    """Texts under the same key, as the operators take them."""
    return docs.select(F.struct(document_key(), text_version()).alias("doc_id"), "text")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the main language of each text; texts without any language go.

    If no document names its language there is nothing to learn from, and all stay as they are.
    """
    model = fit_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return docs
    found = (label_languages(_texts(docs), model).where(F.col("language") != UNKNOWN)
             .select(F.col("doc_id").alias("key"), "language").dropDuplicates(["key"]))
    return _rows(docs).join(found, "key").select(F.col("row").withField("lang", F.col("language")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    kept = near_duplicate_groups(_texts(docs)).where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return _rows(docs).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(_texts(docs), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("key"))
    return _rows(docs).join(leaks, "key", "left_anti").select("row.*")


def _redacted(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping ``spans`` replaced."""
    def join(runs: Column, span: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(
            F.concat(runs, F.array(F.struct(span["start"].alias("start"), span["end"].alias("end")))))

    first = F.struct(F.lit(-2).cast("long").alias("start"), F.lit(-1).cast("long").alias("end"))
    runs = F.aggregate(spans, F.array(first), join)
    # Between two runs stands the text from the end of one to the start of the next.
    edges = F.concat(runs, F.array(F.struct(F.length(text).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))))
    between = F.transform(F.sequence(F.lit(1), F.size(runs)), lambda i: F.substr(
        text, (F.greatest(F.get(edges, i - 1)["end"], F.lit(0)) + 1).cast("int"),
        (F.get(edges, i)["start"] - F.greatest(F.get(edges, i - 1)["end"], F.lit(0))).cast("int")))
    return F.array_join(between, REDACTED)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    found = (find_secrets(_texts(docs)).where(F.size("spans") > 0).select(F.col("doc_id").alias("key"), "spans")
             .dropDuplicates(["key"]))
    text = F.col("row.text")
    clean = F.when(F.col("spans").isNull(), text).otherwise(_redacted(text, F.col("spans")))
    row = F.col("row").withField("text", clean)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(
            F.length(clean).cast(docs.schema["n_chars"].dataType)))
    return _rows(docs).join(found, "key", "left").select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
