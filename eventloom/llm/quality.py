"""Text quality: logistic regression over hashed word n-grams, trained with FTRL updates.

Texts are cut into words and runs of other signs. Each gives its own hash and
its shape (kind, case, length, whether it repeats the word before), and so do
pairs of words and triples of shapes; all are hashed into one space of weights.
Follow-the-regularised-leader keeps most weights at zero. A text's score is the
dot product of its n-gram shares with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import staged
from eventloom.llm.words import U64, mix, slices, span_hashes, utf8

BUCKETS = 1 << 18
SCALE = 16.0  # of the n-gram shares, which are small
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if b > 127 or chr(b).isalnum() or b == 0x27 else 2 for b in range(256)], dtype=np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def held_out(doc_id: Column) -> Column:
    """Rows kept out of training: those whose checksum of the id is a multiple of 5."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word bounds and the buckets of each word's n-grams, for a run of texts at a time."""
    whole, ends = utf8(column)
    for a, b in slices(ends):
        data, offsets = whole[ends[a] : ends[b]], ends[a : b + 1] - ends[a]
        kind = _KIND[data]
        new = np.ones(len(data) + 1, dtype=bool)
        new[1:-1] = kind[1:] != kind[:-1]
        new[offsets] = True
        edges = np.flatnonzero(new)
        said = kind[edges[:-1]] > 0
        start, end = edges[:-1][said], edges[1:][said]
        word = span_hashes(_LOWER[data], start, end)
        upper = (data >= 65) & (data <= 90)
        shape = (kind[start] + 3 * upper[start].astype(np.int64) + 6 * upper[end - 1] + 12 * np.minimum(end - start, 15)).astype(U64)
        for back in (1, 2):
            shape[back:] += U64(192 * back) * (word[back:] == word[:-back])
        shape = mix(shape + U64(1))
        pad = np.zeros(2, dtype=U64)
        after, shapes = np.append(word, pad), np.append(shape, pad)
        found = np.stack([word, shape, mix(word * U64(3) + after[1:-1]), mix(shape * U64(5) + shapes[1:-1] * U64(3) + shapes[2:])])
        yield a, np.searchsorted(start, offsets), (found >> U64(46)).astype(np.int32)


def _sums(weights: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The dot product of each text's n-gram shares with the weights; 0 for a text without words."""
    total = np.concatenate([[0.0], np.cumsum(weights[found].sum(0))])
    return SCALE * (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def train(found: list[np.ndarray], quality: np.ndarray, passes: int = 6, batch: int = 16,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 1e-3) -> np.ndarray:
    """Weights by FTRL-proximal updates over texts in the order given; the last one is the bias."""
    z, n, w = np.zeros((3, BUCKETS + 1))
    for _ in range(passes):
        for low in range(0, len(found), batch):
            part, y = found[low : low + batch], quality[low : low + batch]
            size = np.array([f.shape[1] for f in part])
            grams = np.concatenate(part, axis=1)
            p = 1 / (1 + np.exp(-np.clip(_sums(w, grams, np.concatenate([[0], np.cumsum(size)])) + w[-1], -30, 30)))
            each = np.repeat(SCALE * (p - y) / np.maximum(size, 1), size)
            g = np.bincount(grams.ravel(), np.tile(each, len(grams)), BUCKETS + 1)
            g[-1] = (p - y).sum()
            at = np.flatnonzero(g)
            g = g[at]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w[at]
            n[at] += g * g
            least = np.where(at == BUCKETS, 0, l1)
            w[at] = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - least, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)
    return w


@dataclass
class Model:
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.weights[-1])
        for first, bounds, found in ngrams(column):
            out[first : first + len(bounds) - 1] += _sums(self.weights, found, bounds)
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def _trained(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("order")
    found: list[np.ndarray] = []
    for _, bounds, grams in ngrams(rows["text"]):
        found += [grams[:, a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    weights = train(found, rows["quality"].to_numpy().astype(float))
    at = np.flatnonzero(weights)
    return pa.table({"bucket": at, "weight": weights[at]})


def learn(documents: DataFrame, labels: DataFrame, rows_per_label: int = 8000, models: int = 8) -> Model:
    """Weights from labelled documents that are not held out.

    At most about ``rows_per_label`` documents of either label are used, chosen
    by a hash of their id. They are dealt to ``models`` tasks, whose weights are
    averaged. The bias is then moved by the odds of the labels among all
    labelled documents against those among the chosen ones.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")).where(~held_out(F.col("doc_id")))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = np.log((good + 1) / (bad + 1))
    if not good or not bad:
        return Model(weights)
    share = F.when(F.col("quality") == 1, min(1.0, rows_per_label / good)).otherwise(min(1.0, rows_per_label / bad))
    order = F.xxhash64("doc_id")
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)
    # Some 2 * rows_per_label ids however large the corpus, so they go to the texts.
    sample = documents.where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = staged(sample.select("text", "quality", F.xxhash64(order).alias("order")), "labelled")
    size = {r["quality"]: r["count"] for r in sample.groupBy("quality").count().collect()}
    if len(size) < 2:
        return Model(weights)
    part = F.pmod(F.col("order"), F.lit(min(models, -(-sum(size.values()) // 500))))
    learned = sample.groupBy(part.alias("part")).applyInArrow(_trained, "bucket long, weight double")
    learned = learned.groupBy("bucket").agg(F.sum("weight").alias("weight")).toPandas()
    weights[learned["bucket"].to_numpy()] = learned["weight"].to_numpy() / min(models, -(-sum(size.values()) // 500))
    weights[-1] += np.log(good / bad) - np.log(size[1] / size[0])
    return Model(weights)


def score_quality(documents: DataFrame, labels: DataFrame, rows_per_label: int = 8000, threshold: float = 0.3,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a high score means good text.

    ``labels`` has ``doc_id, quality``; rows of held-out documents teach nothing.
    Null and empty texts get the score of a text without any sign of either
    kind. When the labels don't tell two classes apart, every text gets the
    share of the one there is. Repeated rows are returned each.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model = documents.sparkSession.sparkContext.broadcast(learn(docs, labels, rows_per_label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")
