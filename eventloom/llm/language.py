"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become lower-case letters with single marks for everything between them.
Their one- to three-character grams are hashed into a fixed number of buckets;
a matrix of log-probabilities, buckets by languages, is learned from labelled
rows and sent to every task, which sums the rows of each text's grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import held_out
from eventloom.llm.words import slices, utf8

BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
SMOOTHING = 0.5
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(column: pa.Array, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, character bounds and letter count of a run of texts, and a bucket for each character and gram size.

    Grams that would reach past their text, or begin with two marks, fall into
    the bucket ``BUCKETS``, which has no weight.
    """
    whole, ends = utf8(column)
    for a, b in slices(ends, most):
        data = whole[ends[a] : ends[b]]
        # The one character whose lower case is two characters is replaced first, so bounds stay right.
        text = data.tobytes().decode("utf-8", "replace").replace("İ", "i").lower()
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        bounds = begins[ends[a : b + 1] - ends[a]]
        letter = _letters()[chars]
        chars = np.append(np.where(letter, chars, np.uint32(32)), np.zeros(2, np.uint32))
        marks = np.append(~letter, [True, True])
        out, h = np.empty((len(GRAMS), len(letter)), dtype=np.int64), np.zeros(len(letter), np.uint32)
        for k, size in enumerate(GRAMS):
            h = (h ^ chars[k : k + len(letter)]) * _FACTORS[k]
            h ^= h >> np.uint32(15)
            out[k] = (h ^ np.uint32(size * 0x9E37)) % np.uint32(BUCKETS)
            out[k][marks[:-2] & marks[min(k, 1) : len(marks) - 2 + min(k, 1)]] = BUCKETS
            for back in range(1, size):
                out[k][np.maximum(bounds[1:] - back, bounds[:-1])[bounds[1:] > bounds[:-1]]] = BUCKETS
        yield a, bounds, np.concatenate([[0], np.cumsum(letter)])[bounds], out


def learn(documents: DataFrame, rows_per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability matrix, from labelled documents ``doc_id, text, lang``.

    At most about ``rows_per_language`` documents of each language are used,
    chosen by a hash of their id.
    """
    labelled = documents.where("lang is not null and text is not null").where(~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((BUCKETS + 1, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    code = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS + 1) * len(code), dtype=np.int64)
        for batch in batches:
            of = np.array([code[x] for x in batch.column(1).to_pylist()], dtype=np.int64)
            for first, bounds, _, found in grams(batch.column(0), 1 << 20):
                each = np.repeat(of[first : first + len(bounds) - 1], np.diff(bounds))
                for k in range(len(GRAMS)):
                    total += np.bincount(found[k] * len(code) + each, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    cells = sample.select("text", "lang").repartition(16).mapInArrow(count, "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((BUCKETS + 1) * len(languages))
    total[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.float64)
    total = total.reshape(-1, len(languages))
    total[BUCKETS] = 0
    logs = np.log((total + SMOOTHING) / (total.sum(0) + SMOOTHING * BUCKETS))
    logs[BUCKETS] = 0
    return languages, logs.astype(np.float32)


def _likeliest(column: pa.Array, names: list[str], weights: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Each text's likeliest language, or ``und``, and its probability."""
    best, chance = ["und"] * len(column), np.zeros(len(column))
    for first, bounds, letters, found in grams(column, max(1 << 14, (1 << 21) // max(len(names), 4))):
        known = np.flatnonzero(np.diff(letters)) if names else []
        if not len(known):
            continue
        starts = bounds[:-1][np.diff(bounds) > 0]
        sums = sum(np.add.reduceat(weights[found[k]], starts, axis=0, dtype=np.float64) for k in range(len(GRAMS)))
        sums = sums[np.diff(letters)[np.diff(bounds) > 0] > 0]
        top = sums.argmax(1)
        chance[first + known] = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        for at, language in zip((first + known).tolist(), top.tolist()):
            best[at] = names[language]
    return best, chance


def identify(documents: DataFrame, rows_per_language: int = 5000, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: each text's likeliest language and its posterior probability.

    Only documents that are not held out, and have a language, teach the model.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no document has a language. Repeated rows are returned each.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    languages, logs = learn(docs, rows_per_language)
    model = documents.sparkSession.sparkContext.broadcast((languages, logs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, chance = _likeliest(batch.column(1), *model.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(best), pa.array(chance)], names=["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(score, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def with_language(documents: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents that are in some language, those without a ``lang`` with the likeliest one filled in.

    Null texts and texts without any letter go. Languages are learned from the
    documents that have one; where none has, ``lang`` stays null and every text
    with a letter stays. Other columns are unchanged.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn(documents.select("doc_id", F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))))
    text, lang = documents.columns.index(text_column), documents.columns.index(lang_column)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, _ = _likeliest(batch.column(text), *model.value)
            likeliest = pa.array([None if language == "und" else language for language in best], batch.column(lang).type)
            columns = [pc.coalesce(c, likeliest) if i == lang else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    lettered = F.col(text_column).rlike(r"\p{L}")
    return documents.where(lettered).mapInArrow(told, documents.schema)
