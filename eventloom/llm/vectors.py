"""Search of embedding tables: a stated set of queries against all rows, in blocks.

Vectors are dealt into blocks of bounded size, and a block of queries meets a
block of vectors in a task of its own. Two searches run on such a pair of
blocks: an approximate one in a forest of hash prefixes, which deals vectors by
a hash, and an exact one for integer inner products, which deals them by
length. The exact one reads the longest vectors first; blocks too short to
reach what a query has found there are never sent to it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.tables import staged

BLOCK, QUERY_BLOCK = 8192, 2048
TREES, DEPTH = 64, 24
SHARE = 0.7  # of a block that the forest proposes for a query


def _usable(vector, zero: bool):
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (F.size(vector) > 0) & fine & (F.lit(zero) | F.exists(vector, lambda x: x != 0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    vectors = table["vector"].combine_chunks() if isinstance(table["vector"], pa.ChunkedArray) else table["vector"]
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def _rows(vectors: DataFrame, zero: bool, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector, width`` of the rows that take part, an id once."""
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"), zero))
    # Copies go before the shuffle; of different vectors under one id the least counts.
    return staged(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")), "vectors")


def _compared(rows: DataFrame, queries: DataFrame, method: Callable, score: str) -> DataFrame:
    """What ``method`` finds in each pair of blocks that share ``width``, ``block`` and ``queries``."""

    def run(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = method(data, asked) if len(data) and len(asked) else ([], [], [])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.int64() if score == "long" else pa.float64())})

    key = ["width", "block", "queries"]
    return rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(run, f"query_id long, vec_id long, score {score}")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _dealt(rows: DataFrame, size: int, block: str, order) -> DataFrame:
    """Rows in blocks of about ``size``, numbered from 0 in the column ``block`` by descending ``order``, 0 or more."""
    blocks = max(1, -(-rows.count() // size))
    # Equal values are set apart by less than a billionth, so that a block can end among them.
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 50)
    rows = rows.withColumn("place", (order + 1) * (1 + spread))
    cuts = rows.agg(F.percentile_approx("place", [i / blocks for i in range(blocks)], 100 * blocks)).first()[0] or []
    # One literal, however many blocks there are; the first cut is the least place.
    cuts = F.split(F.lit(",".join(map(repr, cuts[1:]))), ",").cast("array<double>") if cuts[1:] else F.array().cast("array<double>")
    return staged(rows.withColumn(block, F.size(F.filter(cuts, lambda cut: cut >= F.col("place")))).drop("place"), block)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def forest_search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest rows by inner product among those a hash-prefix forest proposes.

    Each tree is the sorted array of the rows' hash strings, one bit a random
    hyperplane. A query starts at its longest matching prefixes and ascends in
    all trees at once, a bit at a time, until the rows below its prefixes make
    up the wanted share of the block.
    """
    planes = np.random.Generator(np.random.PCG64(11)).standard_normal((x.shape[1], TREES * DEPTH))
    weigh = 1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64)
    keys, asked = (((v @ planes > 0).reshape(len(v), TREES, DEPTH) @ weigh).T for v in (x, q))
    order = np.argsort(keys, axis=1, kind="stable")
    keys = np.take_along_axis(keys, order, axis=1)
    low, high = np.zeros((2, TREES, len(q)), dtype=np.int64)
    going = np.ones(len(q), dtype=bool)
    wanted = min(1.0, max(SHARE, 4 * k / len(x))) - 1e-9
    for level in range(DEPTH + 1):
        at = np.flatnonzero(going)
        for t in range(TREES):
            prefix = asked[t, at] >> level
            low[t, at], high[t, at] = np.searchsorted(keys[t], prefix << level), np.searchsorted(keys[t], (prefix + 1) << level)
        going[at] = 1 - np.prod(1 - (high[:, at] - low[:, at]) / len(x), axis=0) < wanted
        if not going.any():
            break
    single, out = x.astype(np.float32), []
    slack = 1e-5 * np.linalg.norm(x, axis=1).max()
    for i in range(len(q)):
        proposed = np.zeros(len(x), dtype=bool)
        for t in range(TREES):
            proposed[order[t, low[t, i] : high[t, i]]] = True
        proposed &= ids != query_ids[i]
        rows = np.flatnonzero(proposed)
        rough = single[rows] @ q[i].astype(np.float32)
        if len(rows) > k:
            rows = rows[rough >= np.partition(rough, -k)[-k] - slack * np.linalg.norm(q[i])]
        scores = (x[rows] * q[i]).sum(1)
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*out))


def length_search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exactly the rows with the largest integer inner products, of those that reach ``least``, a score for each query.

    Rows are read from the longest to the shortest, rotated onto the block's
    singular vectors. A partial sum over the leading directions, plus the
    product of the remaining lengths (Cauchy-Schwarz), bounds each score from
    above; only pairs whose bound reaches the query's k-th best are finished.
    """
    x, q = np.floor(256 * x), np.floor(256 * q)
    order = np.argsort(-np.linalg.norm(x, axis=1), kind="stable")
    ids, x = ids[order], x[order]
    _, turn = np.linalg.eigh(x.T @ x)
    turned, asked = x @ turn[:, ::-1], q @ turn[:, ::-1]
    steps = sorted({max(1, x.shape[1] * part // 8) for part in (4, 6, 7)})
    rest = {h: (np.sqrt((turned[:, h:] ** 2).sum(1)), np.sqrt((asked[:, h:] ** 2).sum(1))) for h in steps}
    lengths, query_lengths = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
    whole, whole_q = x.astype(np.int64), q.astype(np.int64)
    least = least.copy()
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    at, size = 0, 4 * k + 1
    while at < len(x):
        slack = 1e-9 * lengths[at] * query_lengths + 1e-6
        open_ = np.flatnonzero(lengths[at] * query_lengths + slack >= least)
        if not len(open_):
            break
        part = slice(at, min(len(x), at + size))
        h = steps[0]
        partial = asked[open_, :h] @ turned[part, :h].T
        i, j = np.nonzero(partial + rest[h][1][open_, None] * rest[h][0][None, part] + slack[open_, None] >= least[open_, None])
        partial, i, j = partial[i, j], open_[i], j + at
        for before, h in zip(steps, steps[1:]):
            partial += (asked[i, before:h] * turned[j, before:h]).sum(1)
            keep = partial + rest[h][1][i] * rest[h][0][j] + slack[i] >= least[i]
            partial, i, j = partial[keep], i[keep], j[keep]
        other = ids[j] != query_ids[i]
        i, j = i[other], j[other]
        scores = np.concatenate([(whole[j[s : s + 65536]] * whole_q[i[s : s + 65536]]).sum(1) for s in range(0, len(i), 65536)] or [np.zeros(0, np.int64)])
        found = tuple(np.concatenate(pair) for pair in zip(found, (i, ids[j], scores)))
        best = _best(*found, k)
        found = tuple(f[best] for f in found)
        counts = np.bincount(found[0], minlength=len(q))
        full = np.flatnonzero(counts == k)
        least[full] = np.maximum(least[full], found[2][np.cumsum(counts)[full] - 1])
        at, size = part.stop, min(1024, size * 2)
    return query_ids[found[0]], found[1], found[2]


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: approximate nearest rows by inner product.

    Queries are the rows whose id ``every`` divides; a row is not its own
    neighbour. Null and zero vectors, and those with a null or non-finite
    component, take no part; vectors meet only others of the same length. Ties
    go to the smaller id, and rows that repeat an id count once.
    """
    rows = _rows(vectors, False, id_column, vector_column)
    queries = rows.where(F.col("vec_id") % every == 0).toDF(*rows.columns)
    blocks, query_blocks = max(1, -(-rows.count() // BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))
    deal = F.xxhash64("vec_id", "vector")
    rows = rows.withColumn("block", F.pmod(deal, F.lit(blocks))).withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = queries.withColumn("queries", F.pmod(deal, F.lit(query_blocks)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return _ranked(_compared(rows, queries, lambda data, asked: forest_search(*_matrix(data), *_matrix(asked), k), "double"), k)


def _needed_length():
    """The least length with which a vector can give a query its ``least``."""
    # Rounding moves a length by far less than a billionth.
    return F.when((F.col("length") > 0) & (F.col("least") > 0), F.col("least") / F.col("length") * (1 - 1e-9)).otherwise(0.0)


def open_blocks(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """``width, block, queries``: the pairs of blocks in which a query may find a score of its ``least`` or more.

    No score exceeds the product of both lengths, so a block is closed to a
    query once its longest vector is too short for that.
    """
    asked = queries.groupBy("width", "queries").agg(F.min(_needed_length()).alias("needed"))
    return rows.groupBy("width", "block").agg(F.max("length").alias("longest")).join(asked, "width").where("longest >= needed").select("width", "block", "queries")


def largest_products(vectors: DataFrame, every: int = 50, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                     block: int = BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: exactly the largest inner products of vectors in integer steps of 1/256.

    Queries and exclusions are as in :func:`nearest`, but zero vectors take part.
    Each query first meets the block of the longest vectors. The k-th best score
    there decides which of the others can still matter.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(256 * x.cast("double")).cast("double"), F.lit(2.0)))
    rows = _dealt(_rows(vectors, True, id_column, vector_column).withColumn("length", F.sqrt(squares)), block, "block", F.col("length"))
    queries = rows.where(F.col("vec_id") % every == 0).drop("block").withColumn("least", F.lit(float("-inf")))

    def search(data: pa.Table, asked: pa.Table):
        return length_search(*_matrix(data), *_matrix(asked), k, asked["least"].to_numpy())

    def compared(pairs: DataFrame, queries: DataFrame) -> DataFrame:
        asked = queries.join(pairs, ["width", "queries"])
        return _compared(rows.join(pairs, ["width", "block"]), asked.toDF(*asked.columns), search, "long")

    queries = _dealt(queries, query_block, "queries", F.lit(0))
    longest = rows.groupBy("width").agg(F.min("block").alias("block"))
    first = staged(compared(longest.join(queries.select("width", "queries").distinct(), "width"), queries), "found")
    reached = _ranked(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("reached"))
    queries = queries.drop("queries").join(reached, "vec_id", "left").withColumn("least", F.coalesce("reached", "least")).drop("reached")
    queries = _dealt(queries, query_block, "queries", _needed_length())
    rest = staged(open_blocks(rows, queries).join(longest, ["width", "block"], "left_anti"), "pairs")
    return _ranked(first.unionByName(compared(rest, queries)), k)
