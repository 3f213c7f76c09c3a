"""Secrets in text, with the parts of split credentials linked by an interval join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.corpus import read_table, written

SCOPE_CHARS = 200
# Reported wherever they stand. Kind: pattern, group that must be long enough, its least length, and what it must hold, if anything.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Mean something only beside the other parts of a credential.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{16,}+", 0, 16, "^(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]"),
    "endpoint": (r"\b(?:https?://[^\s\"'<>]+|\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b)", 0, 7),
}
# What must stand in scope of a weak part for it to be reported.
IDENTIFIERS, SECRETS = ("access",), ("assign", "hex", "key")
_HIT = "array<struct<kind: string, gap: int, size: int, counts: boolean>>"


def _hits(kind: str, pattern: str, group: int, least: int, needs: str = "") -> Column:
    """Matches of one pattern in order: characters since the last one, own characters, and whether it counts.

    Splitting at the pattern gives the text between matches, and so their places.
    Texts without a match are only searched once.
    """
    text, regex = F.col("text"), F.lit(pattern)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("part"))
    hits = F.transform(F.filter(found, lambda x: x["hit"].isNotNull()), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("size"),
        ((F.length(x["part"]) >= least) & x["part"].rlike(needs)).alias("counts")))
    return F.when(text.rlike(pattern), hits).otherwise(F.array().cast(_HIT))


def _in_scope(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """Rows of ``parts`` with one of ``others`` at most ``scope`` characters away in the same text.

    An interval join: both sides are dealt by text and by stretches of ``scope``
    characters, so only neighbouring stretches are compared.
    """
    stretch = F.floor(F.col("start") / scope)
    near = others.select("row", F.col("start").alias("from"), F.col("end").alias("to"),
                         F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)).alias("stretch"))
    reach = F.explode(F.sequence(stretch, F.floor(F.col("end") / scope))).alias("stretch")
    return (parts.select("*", reach).join(near, ["row", "stretch"])
            .where((F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope)
                   & ((F.col("from") != F.col("start")) | (F.col("to") != F.col("end"))))
            .select(*parts.columns).distinct())


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Every row's ``doc_id`` and its ``spans``: kind, start and end in characters, by start.

    Strong kinds (assigned secrets, access identifiers, long hexadecimal strings)
    are always reported. Weak kinds are parts of a credential: an opaque ``key``
    counts with an access identifier in scope, an ``endpoint`` with an access
    identifier and a secret in scope. Weak parts inside a strong span are not
    repeated. A null text is empty; rows that repeat an id are searched each on
    their own.
    """
    kinds = {**STRONG, **WEAK}
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = F.concat(*(_hits(kind, *rule) for kind, rule in kinds.items()))
    found = written(text.select("doc_id", F.monotonically_increasing_id().alias("row"), hits.alias("hits")), "secret-hits")

    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).alias("order")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    spans = (found.select("row", F.posexplode("hits").alias("at", "hit")).select("row", "at", "hit.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
             .where("counts").select("row", order, "kind", (F.col("end") - F.col("size")).alias("start"), "end"))
    strong = F.col("kind").isin(*STRONG)
    in_order = Window.partitionBy("row").orderBy("start", "order")
    covered = F.max(F.when(strong, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("end")
    spans = spans.withColumn("covered", F.coalesce(covered, F.lit(False))).where(strong | ~F.col("covered")).drop("covered")

    by_identifier = _in_scope(spans.where(~strong), spans.where(F.col("kind").isin(*IDENTIFIERS)), scope_chars)
    endpoints = _in_scope(by_identifier.where("kind = 'endpoint'"), spans.where(F.col("kind").isin(*SECRETS)), scope_chars)
    reported = spans.where(strong).unionByName(by_identifier.where("kind = 'key'")).unionByName(endpoints)
    listed = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("spans"))
    spans = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return found.join(listed, "row", "left").select("doc_id", spans.cast("array<struct<kind: string, start: long, end: long>>").alias("spans"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: strong spans by kind with their digest, and all spans written as text."""
    def written_out(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, STRONG), F.sha2(written_out(strong), 256).alias("base_sha256"), written_out(F.col("spans")).alias("spans"))
