"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insults, threats, targets, negations and words of
reported speech. Each has a small transducer that rewrites the symbol sequence
of a clause: one mutes abuse after a negation, one mutes abuse that is only
reported, one marks abuse in a clause with a target, and the last two put
weights on insults and threats. Their composition leads each clause along one
path, and a document is scored by the weights on its clauses' paths, never by
isolated words. The weights are learned from labelled documents. Insults are
learned too, as word beginnings that toxic documents have and others have not,
so inflected and new forms count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import held_out, staged
from eventloom.llm.words import U64, Words, prefixes, shingles, words

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: English, German, French and Spanish words of each symbol that need no learning.
SEEDS = {
    THREAT: "kill hurt destroy beat burn shoot töten umbringen verletzen schlagen sterben tuer tuez frapper mourir matar herir golpear morir",
    TARGET: "you your yours he she they them him her du dich dir dein ihr euch sie tu toi vous ton votre ils elles tú ti usted ustedes ellos ellas",
    NEGATION: "not no never nobody isn't aren't don't nicht kein keine nie niemals pas jamais aucun nunca ningún tampoco",
    REPORT: "said says wrote writes called quoted reported sagte schrieb nannte berichtete dit écrit appelé rapporté dijo escribió llamó citó",
}
LENGTHS = range(3, 10)  # bytes of a word's beginning
_BREAKS = np.zeros(256, dtype=np.int32)
_BREAKS[[ord(c) for c in ".!?;:,\n"]] = 1

#: What later transducers pass on: abuse that is muted, and abuse in a clause that has a target.
MUTED, AIMED_INSULT, AIMED_THREAT = range(6, 9)
#: Arcs that bear a weight, which is learned: insult or threat, with a target or without one, and abuse that is muted.
KINDS = ("insult", "insult at a target", "threat", "threat at a target", "muted")


@dataclass(frozen=True)
class Transducer:
    """``arcs`` map (state, symbol) to (state, symbol sent on, weights met), or to None where no path goes on.

    Symbols that aren't listed pass unchanged and without weight. A path leads
    from a state of ``starts`` to one of ``ends``; no ``ends`` means that any will do.
    """

    arcs: dict
    starts: tuple = (0,)
    ends: tuple | None = None

    def step(self, state, symbol: int):
        return self.arcs.get((state, symbol), (state, symbol, ()))

    def states(self) -> set:
        return {*self.starts, *(state for state, _ in self.arcs), *(arc[0] for arc in self.arcs.values() if arc)}


#: A negation mutes the next abuse, and words of reported speech mute all that follows in the clause.
NEGATED = Transducer({(0, NEGATION): (1, NEGATION, ()), (1, INSULT): (0, MUTED, ()), (1, THREAT): (0, MUTED, ())})
REPORTED = Transducer({(0, REPORT): (1, REPORT, ()), (1, INSULT): (1, MUTED, ()), (1, THREAT): (1, MUTED, ())})
#: A target may follow the abuse, so one path takes the clause to have none (0) and another to have one, still to come (1) or seen (2).
AIMED = Transducer(
    {(0, TARGET): None, (1, TARGET): (2, TARGET, ())} | {(s, INSULT): (s, AIMED_INSULT, ()) for s in (1, 2)} | {(s, THREAT): (s, AIMED_THREAT, ()) for s in (1, 2)},
    starts=(0, 1), ends=(0, 2))
#: Every insult weighs, and so does everything muted.
INSULTS = Transducer({(0, INSULT): (0, INSULT, (0,)), (0, AIMED_INSULT): (0, AIMED_INSULT, (1,)), (0, MUTED): (0, MUTED, (4,))})
#: A clause threatens once, however many of its words are violent; without a target it may be any sentence about violence.
THREATS = Transducer({(0, THREAT): (1, THREAT, (2,)), (0, AIMED_THREAT): (1, AIMED_THREAT, (3,))})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that passes symbols through ``first`` and what it sends on through ``second``; weights of both add up."""
    arcs = {}
    for a in first.states():
        for b in second.states():
            for symbol in range(AIMED_THREAT + 1):
                one = first.step(a, symbol)
                two = one and second.step(b, one[1])
                arcs[(a, b), symbol] = two and ((one[0], two[0]), two[1], one[2] + two[2])
    ends = tuple((a, b) for a in first.ends or first.states() for b in second.ends or second.states())
    return Transducer(arcs, tuple((a, b) for a in first.starts for b in second.starts), ends)


GRAMMAR = reduce(compose, (NEGATED, REPORTED, AIMED, INSULTS, THREATS))


@lru_cache(maxsize=1 << 16)
def clause(symbols: tuple[int, ...]) -> tuple[int, ...]:
    """How often the path of a clause, given as its symbols, meets each weight; a clause has exactly one path."""
    for state in GRAMMAR.starts:
        counts = [0] * len(KINDS)
        for symbol in symbols:
            arc = GRAMMAR.step(state, symbol)
            if arc is None:
                break
            state = arc[0]
            for weight in arc[2]:
                counts[weight] += 1
        else:
            if state in GRAMMAR.ends:
                return tuple(counts)
    raise ValueError(f"no path for {symbols}")


def _known(text: str) -> np.ndarray:
    return np.sort(np.concatenate([w.hash for w in words(pa.array([text]), letters=True)]))


class Lexicon:
    """Symbols of words: fixed words by their whole hash, learned insults by the hash of a beginning."""

    def __init__(self, insults: np.ndarray):
        self.insults = np.sort(insults.astype(U64))
        self.near = np.zeros(1 << 20, dtype=bool)
        self.near[self.insults >> U64(44)] = True
        self.fixed = {symbol: _known(text) for symbol, text in SEEDS.items()}
        self.fixed_near = np.zeros(1 << 20, dtype=bool)
        for hashes in self.fixed.values():
            self.fixed_near[hashes >> U64(44)] = True

    def symbols(self, w: Words) -> np.ndarray:
        out = np.zeros(len(w.start), dtype=np.int8)
        at = np.flatnonzero(self.fixed_near[w.hash >> U64(44)])
        for symbol, hashes in self.fixed.items():
            out[at[np.isin(w.hash[at], hashes)]] = symbol
        for length in LENGTHS if len(self.insults) else ():
            at, hashes = prefixes(w, length)
            some = np.flatnonzero(self.near[hashes >> U64(44)])
            out[at[some[np.isin(hashes[some], self.insults)]]] = INSULT
        return out

    def counts(self, column: pa.Array) -> np.ndarray:
        """Clauses of each kind in every text of a column."""
        out = np.zeros((len(column), len(KINDS)))
        for w in words(column, letters=True):
            symbols = self.symbols(w)
            said = np.flatnonzero(symbols)
            if not np.isin(symbols[said], (INSULT, THREAT)).any():
                continue
            doc = np.searchsorted(w.bounds, said, side="right") - 1
            clauses = np.cumsum(_BREAKS[w.data])[w.start[said]].astype(np.int64) + (doc << 32)
            edges = np.append(np.flatnonzero(np.diff(clauses, prepend=-1)), len(said))
            abusive = np.add.reduceat(np.isin(symbols[said], (INSULT, THREAT)), edges[:-1])
            for k in np.flatnonzero(abusive).tolist():
                a, b = edges[k], edges[k + 1]
                out[w.first + doc[a]] += clause(tuple(symbols[said[a:b]].tolist()))
        return out


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(counts) @ self.weights + self.bias, -40, 40)))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a task have each word beginning; only sums over all tasks tell which are rare."""
    parts = []
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for w in words(batch.column(0), letters=True):
            doc = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
            for length in LENGTHS:
                at, hashes = prefixes(w, length)
                order = np.lexsort((doc[at], hashes))
                h, d = hashes[order], doc[at][order]
                new = np.ones(len(h), dtype=bool)
                new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
                parts.append((h[new], toxic[w.first + d[new]]))
    if parts:
        hashes, toxic = (np.concatenate(x) for x in zip(*parts))
        found, at = np.unique(hashes, return_inverse=True)
        t = np.bincount(at, toxic, len(found)).astype(np.int64)
        n = np.bincount(at, minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(t), pa.array(n - t)], names=["beginning", "toxic", "other"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and labels with the least shingle hash, which near copies share mostly."""
    for batch in batches:
        least = np.zeros(batch.num_rows, dtype=np.int64)
        for w in words(batch.column(0)):
            values, bounds = shingles(w, 5)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                least[w.first + full] = np.minimum.reduceat(values, bounds[full]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least)], names=["text", "toxic", "signature"])


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
    return w


def learn(documents: DataFrame, labels: DataFrame, rows_per_label: int = 8000) -> Model:
    """Insults and clause weights from labelled documents that are not held out.

    At most about ``rows_per_label`` documents of either label are used, chosen
    by a hash of their id, and one of each group of near copies, so that a text
    copied many times doesn't turn its own words into insults.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out(F.col("doc_id")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Model(Lexicon(np.zeros(0, U64)), np.zeros(len(KINDS)), -3.0)
    share = F.when(F.col("toxic") == 1, min(1.0, rows_per_label / counts[1])).otherwise(min(1.0, rows_per_label / counts[0]))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # Some 2 * rows_per_label ids however large the corpus, so they go to the texts.
    sample = documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.mapInArrow(_signatures, "text string, toxic int, signature long")
    sample = staged(sample.groupBy("signature").agg(F.min_by("text", F.length("text")).alias("text"), F.max("toxic").alias("toxic")).repartition(16), "labelled")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    rate = size.get(1, 0) / max(1, sum(size.values()))
    # A beginning is an insult if nearly all documents with it are toxic, by more of them than chance gives.
    least = max(4, int(np.ceil(9.0 / -np.log(min(0.9, max(rate, 1e-6))))))
    found = (
        sample.select("text", "toxic").mapInArrow(_beginnings, "beginning long, toxic long, other long")
        .groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= least) & (F.col("other") * 20 <= F.col("toxic"))).select("beginning").toPandas()
    )
    lexicon = Lexicon(found["beginning"].to_numpy(np.int64).view(U64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(lexicon.counts(batch.column(0))), pa.list_(pa.float64()))], names=["toxic", "counts"])

    rows = sample.select("text", "toxic").mapInArrow(count, "toxic int, counts array<double>").toPandas()
    weights = _fit(np.log1p(np.stack(rows["counts"])), rows["toxic"].to_numpy(float)) if len(rows) else np.zeros(len(KINDS) + 1)
    return Model(lexicon, weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, labels: DataFrame, rows_per_label: int = 8000, threshold: float = 0.7,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the count of clauses of abuse, for every document.

    ``labels`` has ``doc_id, toxic``; rows of held-out documents teach nothing.
    Null and empty texts get the score of a text without abuse, and so does
    every text when the labels don't tell two classes apart. Repeated rows are
    returned each.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model = documents.sparkSession.sparkContext.broadcast(learn(docs, labels, rows_per_label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = model.value.lexicon.counts(batch.column(1))
            scores = model.value.scores(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(counts[:, :4].sum(1).astype(np.int64))],
                names=["doc_id", "held_out", "score", "predicted", "abusive"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int, abusive long")
