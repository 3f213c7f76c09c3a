"""Declarative table validation: one report row per rule, all rules evaluated.

Row rules are counted in a single aggregation pass over the table; the
schema rule compares the DataFrame schema with the declared one and reads no
data. Failure cases list the individual offending rows per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.session import shared

REPORT_DDL = "rule STRING, column_name STRING, failures BIGINT, passed BOOLEAN"


@dataclass(frozen=True)
class Rule:
    """A validation rule on one column.

    kind: ``not_null``, ``in_set`` (non-null values must be in ``values``),
    ``in_range`` (non-null values within [lo, hi]) or ``set_equals`` (distinct
    non-null values, over rows where ``where`` holds, must equal ``values``;
    failures = size of the symmetric difference).
    """
    kind: str
    column: str
    values: tuple = field(default_factory=tuple)
    lo: float | None = None
    hi: float | None = None
    where: Column | None = None

    def failed(self) -> Column:
        """Per-row failure predicate (row rules only)."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "in_range":
            return c.isNotNull() & ~c.between(F.lit(self.lo), F.lit(self.hi))
        raise ValueError(f"{self.kind} is not a row rule")


def schema_failures(df: DataFrame, declared: StructType) -> int:
    """Number of declared columns missing or mistyped, plus undeclared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    missing = sum(1 for n in wanted if n not in actual)
    extra = sum(1 for n in actual if n not in wanted)
    mistyped = sum(1 for n, t in wanted.items() if n in actual and actual[n] != t)
    return missing + extra + mistyped


def _rule_count(rule: Rule) -> Column:
    if rule.kind in ("not_null", "in_set", "in_range"):
        return F.count_if(rule.failed())
    if rule.kind == "set_equals":
        c = F.col(rule.column)
        scope = rule.where if rule.where is not None else F.lit(True)
        in_scope = scope & c.isNotNull()
        unexpected = F.count_distinct(F.when(in_scope & ~c.isin(list(rule.values)), c))
        missing = [F.lit(1) - F.coalesce(F.max((in_scope & (c == F.lit(v))).cast("int")), F.lit(0))
                   for v in rule.values]
        total = unexpected
        for m in missing:
            total = total + m
        return total
    raise ValueError(f"unknown rule kind {rule.kind}")


def validation_report(df: DataFrame, rules: Sequence[Rule], declared: StructType | None = None) -> DataFrame:
    """Report (rule, column_name, failures, passed) for the schema and each rule."""
    entries = []
    if declared is not None:
        entries.append(F.struct(F.lit("schema").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                                F.lit(schema_failures(df, declared)).cast("long").alias("failures")))
    if rules:
        counts = df.agg(*[_rule_count(r).cast("long").alias(f"_r{i}") for i, r in enumerate(rules)])
    else:
        counts = df.sparkSession.range(1).select(F.lit(0).alias("_none"))
    for i, r in enumerate(rules):
        entries.append(F.struct(F.lit(r.kind).alias("rule"), F.lit(r.column).alias("column_name"),
                                F.col(f"_r{i}").alias("failures")))
    rows = counts.select(F.inline(F.array(*entries)))
    return rows.select("rule", "column_name", "failures", (F.col("failures") == 0).alias("passed"))


def failure_cases(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per (failing row, row rule): rule, column_name, the ``keep``
    columns and the offending value as text (null for ``not_null``)."""
    cases = [F.struct(F.lit(r.kind).alias("rule"), F.lit(r.column).alias("column_name"),
                      r.failed().alias("failed"),
                      (F.lit(None).cast("string") if r.kind == "not_null"
                       else F.col(r.column).cast("string")).alias("failure_value"))
             for r in rules]
    exploded = df.select(*keep, F.explode(F.filter(F.array(*cases), lambda s: s["failed"])).alias("_c"))
    return exploded.select(F.col("_c.rule").alias("rule"), F.col("_c.column_name").alias("column_name"),
                           *keep, F.col("_c.failure_value").alias("failure_value"))


@dataclass(frozen=True)
class TableRule:
    """A rule on one column of one of several tables.

    rule: ``unique`` (failures = rows whose value occurs more than once),
    ``reference`` (rows whose non-null value is absent from ``column`` of the
    table ``target``) or ``all_null`` (rows that hold a value).
    """
    table: str
    rule: str
    column: str
    target: str | None = None


def cross_table_report(tables: dict[str, DataFrame], rules: Sequence[TableRule]) -> DataFrame:
    """One row per rule: table_name, rule, column_name, failures, passed.

    Every table is read once and reduced to its key values with their row
    counts; all references are then looked up in one join. Null keys do not fail.
    """
    keys: dict[str, list[str]] = {}
    for r in rules:
        found = keys.setdefault(r.table, [])
        if r.rule != "all_null" and r.column not in found:
            found.append(r.column)
        if r.target is not None and r.column not in keys.setdefault(r.target, []):
            keys[r.target].append(r.column)
    empty = {t: [r.column for r in rules if r.table == t and r.rule == "all_null"] for t in keys}
    counts = {t: shared(tables[t].groupBy(*keys[t]).agg(F.count(F.lit(1)).alias("_rows"),
                                                         *[F.count(c).alias(f"_has_{c}") for c in empty[t]])) for t in keys}

    def named(df: DataFrame, r: TableRule, failures: Column, *more: Column) -> DataFrame:
        return df.select(F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
                         failures.cast("long").alias("failures"), *more)

    def stacked(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    parts, pointing, targets = [], [], {}
    for r in rules:
        if r.rule == "unique":
            values = counts[r.table].groupBy(r.column).agg(F.sum("_rows").alias("_rows"))
            parts.append(named(values.where((F.col("_rows") > 1) & F.col(r.column).isNotNull()), r, F.col("_rows")))
        elif r.rule == "all_null":
            parts.append(named(counts[r.table], r, F.col(f"_has_{r.column}")))
        elif r.rule == "reference":
            values = counts[r.table].where(F.col(r.column).isNotNull())
            pointing.append(named(values, r, F.col("_rows"), F.lit(r.target).alias("_target"), F.col(r.column).cast("string").alias("_value")))
            targets[r.target, r.column] = counts[r.target].select(
                F.lit(r.target).alias("_target"), F.lit(r.column).alias("column_name"), F.col(r.column).cast("string").alias("_value")).distinct()
        else:
            raise ValueError(f"unknown rule kind {r.rule}")
    if pointing:
        lost = stacked(pointing).join(stacked(list(targets.values())), ["_target", "column_name", "_value"], "left_anti")
        parts.append(lost.select("table_name", "rule", "column_name", "failures"))
    # Every rule appears, also one whose table has no rows.
    one_row = tables[rules[0].table].sparkSession.range(1)
    totals = stacked([*(named(one_row, r, F.lit(0)) for r in rules), *parts]).groupBy("table_name", "rule", "column_name").agg(F.sum("failures").alias("failures"))
    return totals.withColumn("passed", F.col("failures") == 0)
