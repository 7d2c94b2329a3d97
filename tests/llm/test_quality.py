"""The quality classifier on held-out texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import quality

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "")]


@pytest.fixture(scope="module")
def texts():
    """Sentences, and the same kind of words shouted, decorated or repeated."""
    rng, out = random.Random(3), []
    spoil = [lambda w: w.upper() + "!!", lambda w: w + "$$$", lambda w: f"{w} {w}", lambda w: w + " |"]
    for i in range(900):
        words = rng.choices(WORDS, k=rng.randint(20, 120))
        out.append(" ".join(words if i % 3 else map(spoil[i // 3 % 4], words)) + ".")
    return out


def _frames(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, quality double")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_texts_are_told_apart(spark, texts):
    labels = [(i, int(i % 3 > 0)) for i in range(len(texts))]
    docs, known = _frames(spark, [*texts, None, "", "x" * 3_000_000], [*labels, (4, None), (5, 1)])
    rows = {r.doc_id: r for r in quality.score_quality(docs, known).collect()}
    assert len(rows) == len(texts) + 3 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    tested = [i for i in range(len(texts)) if rows[i].held_out]
    assert 100 < len(tested) < 260 and np.mean([rows[i].predicted == int(i % 3 > 0) for i in tested]) > 0.97


def test_labels_of_held_out_rows_teach_nothing(spark, texts):
    labels = [(i, int(i % 3 > 0)) for i in range(len(texts))]
    docs, known = _frames(spark, texts, labels)
    other = known.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = (quality.score_quality(docs, x).orderBy("doc_id").collect() for x in (known, other))
    assert first == second


def test_labels_of_one_kind_and_empty_tables(spark, texts):
    docs, known = _frames(spark, texts[:30], [(i, 1) for i in range(30)])
    assert {r.predicted for r in quality.score_quality(docs, known).collect()} == {1}
    assert quality.score_quality(docs, known.where("false")).count() == 30
    assert quality.score_quality(docs.where("false"), known).count() == 0
