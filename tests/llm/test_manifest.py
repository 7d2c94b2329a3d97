"""Merkle manifests against a plain recursive tree over small rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventloom.llm.manifest import folded_root, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, at string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(nodes):
    """The root over some nodes, and the siblings on each one's way up to it."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in pair if j != i]
        below = [[leaf for i in pair for leaf in below[i]] for pair in pairs]
        nodes = [_digest(*[nodes[i] for i in pair]) for pair in pairs]
    return nodes[0], siblings


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [_leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0], _leaf(r)))] for g in names}
    trees = {g: _tree(leaves[g]) for g in names}
    root, above = _tree([trees[g][0] for g in names])
    return root, sorted((leaf, trees[g][0], _digest(*path, *up)) for g, up in zip(names, above) for leaf, path in zip(leaves[g], trees[g][1]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    langs = [None, "", "en", "en", "en", "fr", "é", "z"]
    out = [(i, rng.choice(["a", None]), rng.choice(langs), rng.choice([None, i]), rng.choice(["", None, "ü" * i, "x y"]), "t", "7") for i in range(83)]
    return [*out, (200, None, "alone", None, "y" * 100_000, None, None), out[5], out[5], (None, "a", "en", 3, "no id", "t", "7"), (None,) * 7]


def test_digests_and_proofs_equal_a_plain_tree(spark, rows):
    root, expected = _expected(rows)
    for levels in (12, 2):  # one round, and several
        found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), levels=levels)
        found = found.select("leaf", "subroot", proof_digest("proof").alias("siblings"), "root", folded_root("leaf", "proof").alias("folded")).collect()
        assert sorted(tuple(r)[:3] for r in found) == expected
        assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_a_changed_row_leads_to_another_root(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.sha2(F.lit("something else"), 256))
    found = manifest(frame, carry=["received", "at"])
    assert found.where(folded_root("received", "proof") == F.col("root")).count() == 0
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "received", "at"]


def test_small_tables(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = (1, "a", "en", 2, "b", "t", "7")
    found = manifest(spark.createDataFrame([one], SCHEMA)).first()
    assert found.leaf == found.subroot == found.root == _leaf(one) and found.proof == []
