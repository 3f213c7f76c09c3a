"""Hard negatives: rows of another label that score close below an anchor's positives.

Anchors are a stated part of the rows and are compared with all of them, in
blocks: rows and anchors are dealt into blocks of bounded size, and each pair
of blocks is one task (:mod:`wardline.llm.threshold_join`). Every task reports
only the best few rows of each window, which are then merged by rank.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.corpus import written
from wardline.llm.threshold_join import best_in_windows

BLOCK_ROWS = 8_192
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these shares (in percent) of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
_ANY_SCORE = 1 << 62
_FOUND = "anchor_id long, window long, window_score long, other_id long, score long"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` with every component ``x`` as ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    return rows.where(known & usable).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return out


def _best_of_blocks(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """Per anchor and window the first ``count`` of ``rows`` by score, then by id.

    ``anchors`` adds to the columns of ``rows`` an array ``windows`` of (window, window_score, low, high).
    """
    row_blocks, anchor_blocks = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (rows, anchors))

    def dealt(df: DataFrame, blocks: int, others: int, *names: str) -> DataFrame:
        """Each row in one block of its side, copied to all blocks of the other."""
        own, other = F.pmod(F.xxhash64(df.columns[0]), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("*", own.cast("int").alias(names[0]), other.alias(names[1]))

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["anchor_id", "window", "window_score", "other_id", "score"]
        found = [np.zeros((5, 0), np.int64)]
        if len(rows) and len(anchors):
            width = max(pc.max(pc.list_value_length(v)).as_py() for v in (rows["vector"], anchors["anchor_vector"]))
            ids, labels = (rows[c].to_numpy() for c in ("id", "label"))
            anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("anchor_id", "anchor_label"))
            windows = anchors["windows"].combine_chunks()
            owner = pc.list_parent_indices(windows).to_numpy()
            window, window_score, low, high = (pc.struct_field(pc.list_flatten(windows), [f]).to_numpy()
                                               for f in ("window", "window_score", "low", "high"))
            for w, j, scores in best_in_windows(_matrix(rows["vector"], width), ids, labels, _matrix(anchors["anchor_vector"], width),
                                                anchor_ids, anchor_labels, owner, low, high, same_label, count):
                found.append(np.stack([anchor_ids[owner[w]], window[w], window_score[w], ids[j], scores]))
        return pa.table(dict(zip(names, np.concatenate(found, axis=1))))

    anchors = anchors.select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                             F.col("vector").alias("anchor_vector"), "windows")
    left = dealt(rows, row_blocks, anchor_blocks, "row_block", "anchor_block").groupBy("row_block", "anchor_block")
    right = dealt(anchors, anchor_blocks, row_blocks, "to_anchor_block", "to_row_block").groupBy("to_row_block", "to_anchor_block")
    best = left.cogroup(right).applyInArrow(search, _FOUND)
    first = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "other_id"))
    return best.withColumn("rank", first).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For every anchor and each of its positives the best-scoring rows of another label below the positive.

    ``rows`` comes from :func:`whole_vectors`; ids must not repeat. The score of a
    row is its inner product with the anchor and must fit a long. Positives are
    the first ``positives`` other rows of the anchor's label; negatives score
    from ``least_percent`` to ``most_percent`` of the positive's score. Ties go to
    the smaller id; fewer are returned where fewer exist, and none for a
    positive with a negative score or for an empty table. Vectors of different
    length are compared over the components both have.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    number = F.lit(_ANY_SCORE)
    anchors = rows.where(is_anchor)
    anywhere = F.struct(F.lit(0).cast("long").alias("window"), F.lit(0).cast("long").alias("window_score"),
                        (-number).alias("low"), number.alias("high"))
    nearest = _best_of_blocks(rows, anchors.withColumn("windows", F.array(anywhere)), True, positives)
    below = F.struct(F.col("other_id").alias("window"), F.col("score").alias("window_score"),
                     F.expr(f"({least_percent} * score + 99) div 100").alias("low"), F.expr(f"{most_percent} * score div 100").alias("high"))
    windows = nearest.where(F.col("score") >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(below).alias("windows"))
    # Written, since the anchors are first counted and then dealt into blocks.
    return _best_of_blocks(rows, written(anchors.join(windows, "id"), "windows"), False, negatives).select(
        "anchor_id", F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        F.col("window_score").alias("positive_score"), F.col("score").alias("negative_score"))
