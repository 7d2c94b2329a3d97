"""Hard negatives for training an embedding model: rows of another label that score nearly as high as a positive.

Anchors are scored against all rows in blocks. A first pass keeps each anchor's
best rows of its own label, its positives. They say which scores are of
interest, so a second pass lets only those rows leave a block that could be
among a positive's first negatives. These pairs are dealt by anchor and sorted
by anchor, descending score and id. An iterator reads the sorted stream row by
row: a positive opens a window of scores, negatives in open windows are handed
out, and a window closes when it is full or the scores fall below it. So no
anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.tables import staged

ROWS, ANCHORS = 8192, 4096  # in a block
STEPS = 256  # a unit of a component
NONE = np.iinfo(np.int64).min


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Where each row's ``k`` highest scores are, ties to the earlier column; ``NONE`` is no score."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, tied = scores > least, scores == least
    return (above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(1, keepdims=True)))) & (scores > NONE)


def _stepped(vectors: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.floor(STEPS * vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1))


def _products(data: pa.Table, asked: pa.Table, most: int = 256) -> Iterator[tuple[slice, np.ndarray]]:
    """Integer inner products of some anchors at a time with all rows of a block."""
    x, q = _stepped(data["vector"], len(data)), _stepped(asked["vector"], len(asked))
    if np.linalg.norm(x, axis=1).max() * np.linalg.norm(q, axis=1).max() >= 2**53:
        x, q = x.astype(np.int64), q.astype(np.int64)  # slower, but exact
    for low in range(0, len(q), most):
        part = slice(low, min(low + most, len(q)))
        yield part, (q[part] @ x.T).astype(np.int64)


def _positives(count: int):
    """The rows of an anchor's label that could be among its first ``count`` ones."""
    def run(data: pa.Table, asked: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, labels = data["vec_id"].to_numpy(), data["label"].to_numpy()
        anchors, own = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        for part, scores in _products(data, asked):
            alike = (own[part, None] == labels) & (anchors[part, None] != ids)
            i, j = np.nonzero(highest(np.where(alike, scores, NONE), count))
            yield anchors[part][i], scores[i, j], ids[j]

    return run


def _negatives(count: int, low: int, high: int):
    """The rows of other labels that could be among the first ``count`` ones in a window of the anchor's."""
    def run(data: pa.Table, asked: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, labels = data["vec_id"].to_numpy(), data["label"].to_numpy()
        anchors, own, tops = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), asked["tops"].to_pylist()
        for part, scores in _products(data, asked):
            unlike, chosen = own[part, None] != labels, np.zeros(scores.shape, dtype=bool)
            for place in range(max(map(len, tops[part]))):
                # From the least to the greatest score; where a positive is missing, none.
                bounds = [(-(-low * t[place] // 100), high * t[place] // 100) if place < len(t) else (0, -1) for t in tops[part]]
                least, most = np.array(bounds, dtype=np.int64).T[:, :, None]
                inside = unlike & (scores >= least) & (scores <= most)
                chosen |= highest(np.where(inside, scores, NONE), count)
            i, j = np.nonzero(chosen)
            yield anchors[part][i], scores[i, j], ids[j]

    return run


def _in_blocks(rows: DataFrame, anchors: DataFrame, method: Callable) -> DataFrame:
    """``anchor_id, score, vec_id`` that the method keeps of each block of rows and block of anchors."""
    blocks, parts = max(1, -(-rows.count() // ROWS)), max(1, -(-anchors.count() // ANCHORS))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        df = df.withColumn("width", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("width", "block", "part")

    def run(data: pa.Table, asked: pa.Table) -> pa.Table:
        # Rows in order of their ids, so that ties go to the smaller one.
        found = list(method(data.sort_by("vec_id"), asked)) if len(data) and len(asked) else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "score", "vec_id"])

    return dealt(rows, "block", blocks, "part", parts).cogroup(dealt(anchors, "part", parts, "block", blocks)).applyInArrow(
        run, "anchor_id long, score long, vec_id long")


def _mined(count: int, low: int, high: int):
    """Negatives from pairs sorted by anchor and descending score, each anchor's positives before negatives of the same score."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for of, score, negative, row in zip(*(c.to_pylist() for c in batch.columns)):
                if of != anchor:
                    anchor, windows = of, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < count and 100 * score >= low * w[1]]
                for window in windows:
                    positive, top, given = window
                    if 100 * score <= high * top:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, row, top, score))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)

    return run


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor and positive.

    Anchors are the rows whose id ``every`` divides. Scores are inner products
    of vectors in integer steps of 1/256 and must fit a long; ties go to the
    smaller id. A positive's negatives score from ``low`` to ``high`` percent of
    it. Rows without an id or label, with a null or empty vector or a null or
    non-finite component take no part. Rows that repeat an id count once, with
    the least of their labels and vectors. Vectors meet only those of the same length.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    rows = staged(rows, "labelled-vectors")
    anchors = rows.where(F.col("vec_id") % every == 0).toDF(*rows.columns)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = _in_blocks(rows, anchors, _positives(positives)).withColumn("place", F.row_number().over(best))
    found = staged(found.where(F.col("place") <= positives).drop("place"), "positives")
    tops = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))

    pairs = _in_blocks(rows, anchors.join(tops, "vec_id"), _negatives(negatives, low, high)).withColumn("negative", F.lit(True))
    pairs = pairs.unionByName(found.withColumn("negative", F.lit(False))).select("anchor_id", "score", "negative", "vec_id")
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return ordered.mapInArrow(_mined(negatives, low, high), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
