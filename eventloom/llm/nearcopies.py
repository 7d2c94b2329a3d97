"""Near-duplicate documents: SetSketch registers, banding, likelihood estimates, exact confirmation.

A document is its set of distinct five-word shingles. Each set is summed up in
a SetSketch: register i holds ``floor(1 - log_b x)`` of the smallest of the
set's exponential draws, so registers of a union are maxima of registers, and
two sets agree in a register with about their Jaccard similarity. Documents
that agree in a whole band of registers are candidates; a joint likelihood over
all registers discards candidates that are far too different, and the rest are
confirmed on their full sets.

Groups of copies never meet as all pairs. Equal sets are one representative
from the start. In each band bucket every member is compared with two centres
first; only pairs of members that still lie in different components afterwards
are compared as well, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import components
from eventloom.llm.tables import staged, texts_of
from eventloom.llm.words import U64, distinct, mix, shingles, words

SHINGLE_WORDS = 5
BAND_REGISTERS = 4
BANDS = 28  # a pair at similarity 0.85 shares no band with probability below 2e-9
REGISTERS = BANDS * BAND_REGISTERS
LOG_BASE = float(np.log(1.001))
SURE = 20.0  # log-likelihood by which an estimate must rule the threshold out

_draw = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, REGISTERS, dtype=U64) * U64(2) + U64(1)
_KEPT = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty set, one row a set."""
    starts = bounds[:-1]
    least = np.empty((len(starts), REGISTERS), dtype=np.float64)
    for i, odd in enumerate(_draw):
        least[:, i] = np.minimum.reduceat(values * odd, starts)
    draws = -np.log1p(-(least + 1.0) / 2.0**64)
    return np.clip(np.floor(1 - np.log(np.maximum(draws, 1e-28)) / LOG_BASE), 0, 65535).astype("<u2")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch.column(1)):
            values, bounds = distinct(*shingles(w, SHINGLE_WORDS))
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            sums, regs = np.zeros((2, len(n)), dtype=np.int64), [None] * len(n)
            if len(full):
                edges = np.append(bounds[full], bounds[-1])
                sums[0, full] = np.add.reduceat(values, edges[:-1]).view(np.int64)
                sums[1, full] = np.add.reduceat(mix(values), edges[:-1]).view(np.int64)
                for at, row in zip(full.tolist(), registers(values, edges)):
                    regs[at] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(w.first, len(n)), pa.array(n), pa.array(sums[0]), pa.array(sums[1]), pa.array(regs, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch.column(1)):
            values, bounds = distinct(*shingles(w, SHINGLE_WORDS))
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first, len(sets)), sets], names=["doc_id", "shingles"])


def likely(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray, percent: int) -> np.ndarray:
    """Whether registers leave it possible that two sets reach the threshold.

    ``above`` and ``below`` count registers in which the first set's value is
    the larger or the smaller. The similarity's joint likelihood given both
    set sizes is compared at its best value and at the threshold.
    """
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = np.minimum(u / v, v / u)
    shrink = -np.expm1(-LOG_BASE)

    def score(j: np.ndarray) -> np.ndarray:
        p = -np.log1p(-np.clip(u - v * j, 1e-12, 1) * shrink) / LOG_BASE
        q = -np.log1p(-np.clip(v - u * j, 1e-12, 1) * shrink) / LOG_BASE
        return above * np.log(p) + below * np.log(q) + (REGISTERS - above - below) * np.log(np.clip(1 - p - q, 1e-12, 1))

    wanted = np.full(len(u), percent / 100)
    best = np.max([score(np.minimum(most, wanted * k / 32)) for k in range(33)], axis=0)
    return (most >= wanted - 1e-9) & (best - score(np.minimum(most, wanted)) <= SURE)


def _probable(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, n_a, n_b = (batch.column(i).to_numpy() for i in range(4))
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (4, 5))
            keep = likely(n_a, n_b, (left > right).sum(1), (left < right).sum(1), percent)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of representatives whose full sets reach the threshold."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))

    close = (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .select("a", "b", "n_a", "n_b", "r_a", "r_b")
        .mapInArrow(_probable(percent), "a long, b long")
    )
    close = staged(close, "candidates")
    ids = close.select(F.explode(F.array("a", "b")).alias("doc_id"))
    full = staged(texts_of(docs, ids).mapInArrow(_sets, "doc_id long, shingles array<long>"), "sets")

    def whole(name: str) -> DataFrame:
        return full.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"s_{name}"))

    both = F.size(F.array_intersect("s_a", "s_b"))
    return (
        close.join(whole("a"), "a").join(whole("b"), "b")
        .where(both * 100 >= (F.size("s_a") + F.size("s_b") - both) * percent)
        .select("a", "b")
    )


def overlaps(tokens: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, as a matrix."""
    values, owner = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, at, count = np.unique(values, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1  # a value of one set alone is in no intersection
    shared = count[at] > 1
    at, owner = column[at[shared]], owner[shared]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    out = np.zeros((len(tokens), len(tokens)), dtype=np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, 8192):
        part = slice(*np.searchsorted(at, [low, low + 8192]))
        held = np.zeros((len(tokens), 8192), dtype=np.float32)
        held[owner[part], at[part] - low] = 1
        out += held @ held.T
    return out


def _across(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        doc, component, n, part = (rows[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "part"))
        tokens = [np.frombuffer(t, np.uint32) for t in rows["tokens"].to_pylist()]
        lost = n - [len(t) for t in tokens]
        # As many shared shingles may have fallen together as either set has lost.
        common = overlaps(tokens) + np.minimum(lost[:, None], lost[None, :])
        wanted = common * (100 + percent) >= (n[:, None] + n[None, :]) * percent
        wanted &= (doc[:, None] < doc[None, :]) & (component[:, None] != component[None, :])
        if rows["low_part"][0].as_py() != rows["high_part"][0].as_py():
            wanted &= part[:, None] != part[None, :]
        a, b = np.nonzero(wanted)
        return pa.table({"a": doc[a], "b": doc[b]})

    return run


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set in 32 bits a shingle; values that fall together are missing from the tokens, but not from the count."""
    for batch in batches:
        for w in words(batch.column(1)):
            values, bounds = distinct(*shingles(w, SHINGLE_WORDS))
            short = (values >> U64(32)).astype("<u4")
            sets = [np.unique(short[a:b]).tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first, len(sets)), pa.array(sets, pa.binary()), pa.array(np.diff(bounds))], names=["doc_id", "tokens", "n_shingles"])


def _between_components(shared: DataFrame, found: DataFrame, docs: DataFrame, percent: int, block: int) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket, lie in different components and look similar enough.

    Members of a bucket are compared in blocks of about ``block`` documents, and
    only pairs that pass leave the task.
    """
    placed = shared.select("bucket", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = staged(placed.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed-buckets")
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")).where("low < high")
    mixed = mixed.groupBy("who", "members").agg(F.min("bucket").alias("bucket"))  # buckets of the same members count once
    placed = staged(placed.join(mixed.select("bucket", "members"), "bucket"), "mixed-buckets")
    sets = staged(texts_of(docs, placed).mapInArrow(_tokens, "doc_id long, tokens binary, n_shingles long"), "tokens")
    parts = F.ceil(F.col("members") / block).cast("int")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    placed = placed.withColumn("low_part", F.least("part", "with")).withColumn("high_part", F.greatest("part", "with"))
    return placed.join(sets, "doc_id").groupBy("bucket", "low_part", "high_part").applyInArrow(_across(percent), "a long, b long").distinct()


def _buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, doc_id)`` for each band of each representative's registers."""
    width = 2 * BAND_REGISTERS
    keys = [F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)]
    return sets.select("doc_id", F.explode(F.array(*keys)).alias("bucket"))


def near_copies(documents: DataFrame, percent: int = 85, block: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's set size and component under links of Jaccard similarity ``percent`` / 100 or more.

    Returns ``doc_id, n_shingles, component_id, kept``: the component is the
    smallest id reachable over links, and ``kept`` marks that document. Null
    and empty texts have an empty set, belong to no group and are kept, as is
    a row without an id. Rows that repeat an id are returned each.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = staged(docs.mapInArrow(_sketch, _KEPT), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    sets = staged(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
        .agg(F.min("doc_id").alias("doc_id"), F.max("registers").alias("registers")),
        "distinct-sets",
    )
    shared = _buckets(sets)
    centres = shared.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = staged(shared.join(centres, "bucket"), "buckets")
    first = shared.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("doc_id").alias("b")), F.struct(F.col("doc_id").alias("a"), F.col("high").alias("b")))).alias("p"))
    first = staged(first.select("p.a", "p.b").where("a < b").distinct(), "pairs")
    links = staged(_confirmed(first, sets, docs, percent), "links")
    found = components(links)

    rest = _between_components(shared, found, docs, percent, block)
    more = staged(_confirmed(rest, sets, docs, percent), "links")
    if not more.isEmpty():
        found = components(links.unionByName(more))

    groups = sets.select(*key, F.col("doc_id").alias("node")).join(found, "node", "left")
    groups = groups.select(*key, F.coalesce("component", "node").alias("component_id"))
    return (
        sketches.select("doc_id", *key).join(groups, key, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents less all but one of each group of near copies, columns unchanged.

    Rows whose id is null or repeats are told apart by their texts.
    """
    unclear = staged(documents.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("unclear_id")), "unclear-ids")
    if unclear.isEmpty():
        kept = near_copies(documents, percent).where("kept").select("doc_id")
        return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
    ids = documents.select(F.struct(*documents.columns).alias("doc"), "doc_id", "text")
    ids = ids.join(unclear, F.col("doc_id") == F.col("unclear_id"), "left")
    clear = F.col("doc_id").isNotNull() & F.col("unclear_id").isNull()
    rows = staged(ids.select("doc", "text", F.when(clear, F.col("doc_id").cast("long")).otherwise(F.xxhash64("doc_id", "text")).alias("row")), "rows")
    kept = near_copies(rows, percent, id_column="row").where("kept").select(F.col("doc_id").alias("row")).distinct()
    rows = rows.join(kept, "row", "left_semi").dropDuplicates(["row"])
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in documents.columns])
