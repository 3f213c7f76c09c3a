"""Small, proven-bounded tables held as local relations.

Rows already on the driver (a size-checked dimension) become an inline
``VALUES`` table. Spark plans it as a local relation: filters and projections
over it are evaluated while planning, collecting it needs no job, and it is
broadcast into joins straight from the driver. (A DataFrame created from
Python rows is backed by a distributed dataset instead, and every use of it
launches jobs.)
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructType, TimestampNTZType)


def sql_literal(value, dtype: DataType) -> str:
    """A Spark SQL literal of ``value`` with type ``dtype``."""
    name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {name})"
    if isinstance(dtype, StringType):
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return f"CAST({int(value)} AS {name})"
    if isinstance(dtype, (DoubleType, FloatType)):
        v = float(value)
        if math.isnan(v) or math.isinf(v):
            return f"CAST('{v}' AS {name})"
        return f"CAST({v!r} AS {name})"
    if isinstance(dtype, BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, TimestampNTZType) and isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(dtype, DateType) and isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no literal for {name}")


def local_frame(spark: SparkSession, rows: Sequence[Row], schema: StructType) -> DataFrame:
    """``rows`` (with ``schema``) as a local relation."""
    names = [f.name for f in schema.fields]
    cols = ", ".join(f"`{n}`" for n in names)
    if rows:
        body = ", ".join("(" + ", ".join(sql_literal(r[f.name], f.dataType) for f in schema.fields) + ")"
                         for r in rows)
        df = spark.sql(f"SELECT * FROM VALUES {body} AS t({cols})")
    else:
        nulls = ", ".join(sql_literal(None, f.dataType) for f in schema.fields)
        df = spark.sql(f"SELECT * FROM VALUES ({nulls}) AS t({cols})").where(F.lit(False))
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
