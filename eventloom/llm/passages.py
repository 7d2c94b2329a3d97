"""Passages that repeat across documents: exact spans grown from matching places.

Searches for repeats hand over pairs of documents with places, as word numbers,
at which both say the same. Each place is extended to the left and to the right
for as long as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.tables import staged, texts_of
from eventloom.llm.words import U64, Words, first_places, run_hashes, words


def common_span(a: np.ndarray, b: np.ndarray, at_a: int, at_b: int) -> tuple[int, int]:
    """How many words agree to the left of a place, and from it on to the right."""
    most = min(at_a, at_b)
    differ = np.flatnonzero(a[at_a - most : at_a][::-1] != b[at_b - most : at_b][::-1])
    left = int(differ[0]) if len(differ) else most
    most = min(len(a) - at_a, len(b) - at_b)
    differ = np.flatnonzero(a[at_a : at_a + most] != b[at_b : at_b + most])
    return left, int(differ[0]) if len(differ) else most


def _each(column: pa.Array) -> Iterator[np.ndarray]:
    for w in words(column):
        for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
            yield w.hash[a:b]


def _extend(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), _each(batch.column(3)), _each(batch.column(4)))
            for a, b, places, words_a, words_b in rows:
                done: dict[int, int] = {}
                for place in sorted(places, key=lambda p: p["at_a"]):
                    at_a, at_b = place["at_a"], place["at_b"]
                    if at_a > len(words_a) or at_b > len(words_b):  # another text under the same id
                        continue
                    if done.get(at_a - at_b, -1) > at_a:
                        continue
                    left, right = common_span(words_a, words_b, at_a, at_b)
                    done[at_a - at_b] = at_a + right
                    if left + right >= least:
                        out += [(a, at_a - left, left + right, b), (b, at_b - left, left + right, a)]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "first_word", "words", "other_id"])

    return run


PLACES = "key {key}, around long, doc_id long, at int, windows int"
_BESIDE = "part long, key {key}, around long, same boolean, a long, at_a int, windows_a int, b long, at_b int, windows_b int"


def minima(w: Words, values: np.ndarray, width: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, at, least`` of every window of ``length`` words: where it begins, and the first least value of its first ``width`` words."""
    if len(w.hash) < length:
        return (np.zeros(0, np.int64),) * 3
    views = np.lib.stride_tricks.sliding_window_view(values, width)[: len(w.hash) - length + 1]
    at = np.arange(len(views))
    doc = np.searchsorted(w.bounds, at, side="right") - 1
    inside = np.flatnonzero(at + length <= w.bounds[doc + 1])
    return doc[inside], inside, (views.argmin(1) + at)[inside]


def anchors(w: Words, values: np.ndarray, width: int, length: int) -> tuple[np.ndarray, ...]:
    """Where the windows of ``length`` words have their anchors: ``doc, anchor, first, windows, around``.

    A window's anchor is the first least of the values of its first ``width``
    words, so equal windows have it at the same word. The
    ``windows`` windows from ``first`` on share an anchor, and ``around`` is a hash
    of all their words. Each document gives equal surroundings once.
    """
    doc, at, anchor = minima(w, values, width, length)
    if not len(at):
        return (at,) * 4 + (np.zeros(0, U64),)
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    windows = np.diff(np.append(begin, len(at)))
    anchor, doc, first = anchor[begin], doc[begin], at[begin]
    around = run_hashes(w.hash, first, first + windows - 1 + length) + (anchor - first).astype(U64)
    once, _ = first_places(doc, around)
    return doc[once], anchor[once], first[once], windows[once], around[once]


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours with equal keys in a sorted part; its first and last row come back too, for the parts beside it."""
    part, last = TaskContext.get().partitionId(), None
    names = ["part", "key", "around", "same", "a", "at_a", "windows_a", "b", "at_b", "windows_b"]

    def edge(row: pa.RecordBatch, side: int) -> pa.RecordBatch:
        empty = [pa.nulls(1, t) for t in (pa.bool_(), pa.int64(), pa.int32(), pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array([2 * part + side], pa.int64()), *row.columns[:2], *empty, *row.columns[2:]], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield edge(batch.slice(0, 1), 0)
        else:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        last = batch.slice(batch.num_rows - 1)
        keys, around, doc = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        equal, same = pc.equal(keys[:-1], keys[1:]).to_numpy(zero_copy_only=False), around[1:] == around[:-1]
        at = np.flatnonzero(equal & ~(same & (doc[1:] == doc[:-1])))
        sides = [batch.column(c).take(pa.array(at + k)) for k in (0, 1) for c in (2, 3, 4)]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int64()), pa.nulls(len(at), keys.type), pa.nulls(len(at), pa.int64()), pa.array(same[at]), *sides], names=names)
    if last is not None:
        yield edge(last, 1)


def beside(places: DataFrame) -> DataFrame:
    """Neighbours ``same, a, at_a, windows_a, b, at_b, windows_b`` with equal keys in the order of ``key, around, doc_id, at``.

    The rows are sorted across the cluster, so a key that very many documents
    have is spread over several tasks. ``same`` tells whether the surroundings are
    equal too; then the neighbours are different documents.
    """
    order = ["key", "around", "doc_id", "at"]
    ordered = places.select(*order, "windows").repartitionByRange(*order).sortWithinPartitions(*order)
    found = staged(ordered.mapInArrow(_beside, _BESIDE.format(key=places.schema["key"].dataType.simpleString())), "neighbours")
    # The last row of a part beside the first of the next: two rows a part.
    before = Window.orderBy("part")
    edges = found.where("part is not null").select(
        F.col("key") == F.lag("key").over(before), F.col("around") == F.lag("around").over(before),
        *[F.lag(c).over(before) for c in ("b", "at_b", "windows_b")], "b", "at_b", "windows_b")
    edges = edges.toDF("equal", "same", "a", "at_a", "windows_a", "b", "at_b", "windows_b").where("equal and not (same and a = b)").drop("equal")
    return found.where("part is null").select(*edges.columns).unionByName(edges)


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(2)):
                places = batch.column(1).slice(w.first, len(w.bounds) - 1)
                doc = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy())
                first, windows = (x.to_numpy().astype(np.int64) for x in places.flatten().flatten())
                doc, first = np.repeat(doc, windows), np.repeat(first, windows)
                at = first + np.arange(len(first)) - np.repeat(np.cumsum(windows) - windows, windows)
                inside = w.bounds[doc] + at + length <= w.bounds[doc + 1]
                doc, at = doc[inside], at[inside]
                start = w.bounds[doc] + at
                key = run_hashes(w.hash, start, start + length)
                once, _ = first_places(doc, key)
                n = len(once)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[once].view(np.int64)), pa.array(np.zeros(n, np.int64)), batch.column(0).take(pa.array(w.first + doc[once])),
                     pa.array(at[once].astype(np.int32)), pa.array(np.ones(n, np.int32))], names=["key", "around", "doc_id", "at", "windows"])

    return run


def shared_passages(places: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, first_word, words, other_id``: spans of at least ``min_words`` words that both documents hold.

    ``places`` has a row ``key, around, doc_id, at, windows`` for each anchor of
    a document's windows of ``min_words`` words; equal windows have equal keys.
    Documents with equal surroundings are matched in turn. Where surroundings
    differ under one key, some windows may still be equal: there the windows
    themselves are matched, for one or two documents of each surroundings. So
    documents that are compared always share a whole window, and each window
    that several documents hold is compared in every one of them.
    """
    found = beside(places)
    sides = F.array(*[F.struct(F.col(x).alias("doc_id"), F.struct(F.col(f"at_{x}").alias("at"), F.col(f"windows_{x}").alias("windows")).alias("place")) for x in "ab"])
    unlike = found.where("not same").select(F.explode(sides).alias("x")).select("x.*")
    unlike = staged(unlike.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "unlike-places")
    windows = unlike.join(texts_of(docs, unlike), "doc_id").select("doc_id", "places", "text").mapInArrow(_windows(min_words), PLACES.format(key="long"))
    matches = found.where("same").unionByName(beside(staged(windows, "windows")).where("same")).where("a != b")
    one, other = (F.struct(F.col(x).alias("id"), F.col(f"at_{x}").alias("at")) for x in "ab")
    matches = matches.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    pairs = matches.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.collect_set(F.struct(F.col("a.at").alias("at_a"), F.col("b.at").alias("at_b"))).alias("places"))
    pairs = staged(pairs, "matches")
    texts = staged(texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "matched-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "places", "text_a", "text_b").mapInArrow(_extend(min_words), "doc_id long, first_word long, words long, other_id long").distinct()
