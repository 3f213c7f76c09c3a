"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import scratch_path

# Stands for a null document id inside the operators: sorts before every real id.
NULL_ID = -(1 << 63)
# Longer texts are learned from only where a label has fewer others than enough.
ORDINARY_BYTES, ENOUGH_TEXTS = 20_000, 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: later jobs, and tasks repeated after an executor is
    lost, read the files instead of computing the rows again. The files are
    deleted when the session's process ends.
    """
    path = scratch_path(df.sparkSession, name)
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(doc_id: str = "doc_id") -> Column:
    """The id as a non-null number."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID))


def text_version(text: str = "text") -> Column:
    """The text's hash: tells rows apart that repeat an id with another text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def squeezed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and its text as ``ztext``, compressed document by document.

    For texts that cross a shuffle: they take well under half their size on
    disk, where Spark's own block compression saves about a third.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.select(*columns).dtypes)

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1, write_content_size=True).compress
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            packed = pa.array([pack(t.as_buffer()) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), packed], [*columns, "ztext"])

    return docs.select(*columns, "text").mapInArrow(squeeze, schema + ", ztext binary")


def unsqueezed(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of compressed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(t.as_buffer()) for t in texts]


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id as text leaves remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, count: int, max_bytes: int) -> tuple[pa.Table, dict]:
    """Texts with their labels for fitting a model on the driver, and how many rows each label has.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null are left out, and so are
    empty texts. About ``count`` ids of each label are taken (all if there are
    fewer), by a hash of the id, so the same tables give the same sample. Of
    these, each label keeps whole texts up to its share of ``max_bytes``, those of
    ordinary length first. Longer ones, which hold much that the label does not
    speak of, only fill up to ``ENOUGH_TEXTS``. The first is kept whatever its length.
    """
    labels = labels.select("doc_id", "label").dropna()
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not sizes:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}), sizes
    share = F.element_at(F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, count / n))), F.col("label"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = labels.where(place < share * (1 << 30)).limit(2 * count * len(sizes))
    texts = written(docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(chosen), "doc_id")
                    .select("text", "label", place.alias("place"), F.monotonically_increasing_id().alias("row")), "sample")
    size = F.octet_length("text")
    order = Window.partitionBy("label").orderBy(size > ORDINARY_BYTES, "place", "row")
    kept = texts.select("row", size.alias("size"), F.row_number().over(order).alias("rank"), F.sum(size).over(order).alias("bytes")).where(
        (F.col("bytes") <= max_bytes // len(sizes)) & ((F.col("size") <= ORDINARY_BYTES) | (F.col("rank") <= ENOUGH_TEXTS))
        | (F.col("rank") == 1)).select("row")
    return texts.join(F.broadcast(kept), "row").orderBy("label", "place", "row").select("text", "label").toArrow(), sizes


def with_label(sample: pa.Table, label) -> pa.ChunkedArray:
    """The sampled texts of one label."""
    return sample.filter(pc.equal(sample["label"], label))["text"]
