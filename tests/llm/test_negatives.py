"""Hard negatives against brute force over all pairs of small vectors."""

import numpy as np

from eventloom.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(ids, x, labels, every, positives, count, low, high):
    whole, out = np.floor(256 * x.astype(float)).astype(int), []
    for a in range(len(ids)):
        if ids[a] % every:
            continue
        order = sorted(range(len(ids)), key=lambda j: (-int(whole[a] @ whole[j]), ids[j]))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:positives]:
            top = int(whole[a] @ whole[p])
            near = [(ids[j], int(whole[a] @ whole[j])) for j in order if labels[j] != labels[a] and low * top <= 100 * int(whole[a] @ whole[j]) <= high * top]
            out += [(ids[a], ids[p], rank, row, top, score) for rank, (row, score) in enumerate(near[:count], 1)]
    return sorted(out)


def test_equal_to_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[40:120] = x[39]  # ties
    x[130:140] = 0  # windows of zero width
    labels = rng.integers(0, 3, 300)
    labels[7:9] = 5  # too few positives
    rows = [(i, v.tolist(), int(l), "s") for i, (v, l) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1, "s"), (1010, [], 1, "s"), (1020, [float("nan")] * 8, 1, "s"), (1030, [None] * 8, 1, "s"), (1040, [1.0] * 8, None, "s"), (None, [1.0] * 8, 1, "s"), (1050, [1.0], 1, "s")]
    frame = spark.createDataFrame([*rows, *odd, rows[0], rows[10], rows[10]], SCHEMA)
    for block in (8192, 70):  # one block, and a grid of them
        monkeypatch.setattr(negatives, "ROWS", block)
        monkeypatch.setattr(negatives, "ANCHORS", max(10, block // 7))
        found = sorted(tuple(r) for r in negatives.hard_negatives(frame, every=10, positives=4, negatives=6, low=20, high=95).collect())
        assert found == _expected(range(300), x, labels, 10, 4, 6, 20, 95)


def test_large_components_and_empty_tables(spark):
    rows = [(0, [3e6, 1e6], 0, ""), (1, [3e6, 1e6], 0, ""), (2, [2e6, 1e6], 1, ""), (3, [2e6, 1e6 + 1], 1, "")]
    found = [tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()]
    top, scores = 65536 * (9 * 10**12 + 10**12), [65536 * (6 * 10**12 + 10**12 + extra) for extra in (10**6, 0)]
    assert found == [(0, 1, 1, 3, top, scores[0]), (0, 1, 2, 2, top, scores[1])]
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
