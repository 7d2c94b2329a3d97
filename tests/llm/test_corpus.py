"""Corpus operators against brute force, on small rows made up for these tests and on odd input."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventloom.llm import chunks, language, lines, mixing, nearcopies, packing, suffixes, toxicity, vectors
from eventloom.llm.components import components
from eventloom.llm.words import words as read_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, score int"
VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "")]


def _text(rng, n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def _frame(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: "xx"):
    rows = [(i, t, lang(i), source(i), len(t or ""), "other", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def copies(spark):
    """Texts with exact and near copies in a chain, shared passages, repeats, nulls, blanks and one very long text."""
    rng = random.Random(1)
    base = [_text(rng, 120) for _ in range(12)]
    texts = list(base)
    for k in range(6):  # each differs from the one before in a word
        words = texts[-1 if k else 0].split()
        words[10 + 17 * k] = "changed"
        texts.append(" ".join(words))
    texts += [base[3], base[3].upper(), None, "", " \n\t ", "one", "One", "one two three", "one two three", "é" * 50, _text(rng, 30_000)]
    passage = _text(rng, 60)
    texts += [_text(rng, 80) + " " + passage + "\n" + _text(rng, 40), _text(rng, 33) + "  " + passage, "die " * 90, _text(rng, 20) + " die" * 90]
    return texts


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_copies_equal_all_pairs(spark, copies):
    sets = [_shingles(t) for t in copies]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    for block in (1024, 3):
        rows = nearcopies.near_copies(_frame(spark, copies), block=block).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    kept = nearcopies.without_near_copies(_frame(spark, copies))
    assert kept.columns == _frame(spark, []).columns and {r.doc_id for r in kept.collect()} == set(group)


def test_prepared_corpus_has_no_copies_from_four_fifths_on(spark):
    words = _text(random.Random(12), 104).split()
    changed = [*words[:30], "changed", *words[31:60], "changed", *words[61:]]  # 90 of 110 shingles are shared: 0.82
    kept = corpus_pipeline.near_duplicates(spark, _frame(spark, [" ".join(words), " ".join(changed)]), "")
    assert [r.doc_id for r in kept.collect()] == [0]


def test_texts_with_null_and_repeated_ids_stay(spark):
    rng = random.Random(13)
    texts = [_text(rng, 60) for _ in range(12)]
    rows = [(None if i < 4 else 7 if i < 8 else i, t, "xx", "s", len(t), "other", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[5]], SCHEMA)
    told = language.with_language(docs)
    assert sorted(r.text for r in told.collect()) == sorted([*texts, texts[0], texts[5]])
    assert sorted(r.text for r in mixing.mixed(told).collect()) == sorted([*texts, texts[0], texts[5]])
    assert sorted(r.text for r in nearcopies.without_near_copies(told).collect()) == sorted(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_overlaps_equal_set_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 20_000, n)).astype(np.uint32) for n in (0, 1, 50, 9_000, 12_000)]
    assert nearcopies.overlaps(sets)[np.triu_indices(5, 1)].tolist() == [len(np.intersect1d(sets[i], sets[j])) for i in range(5) for j in range(i + 1, 5)]


@pytest.mark.parametrize("find", [chunks.repeated_chunks, suffixes.repeated_suffixes])
def test_shared_passages_are_found_and_exact(spark, copies, find):
    rows = find(_frame(spark, copies)).collect()
    words = [(t or "").lower().split() for t in copies]
    for r in rows:
        assert r.words >= 50
        span = " ".join(words[r.doc_id][r.first_word : r.first_word + r.words])
        assert span in " ".join(words[r.other_id])
    found, n = {r.doc_id for r in rows}, len(copies)
    assert {0, 3, *range(12, 20), n - 4, n - 3, n - 2, n - 1} == found


@pytest.mark.parametrize("find", [chunks.repeated_chunks, suffixes.repeated_suffixes])
def test_passages_of_short_words_are_found(spark, find):
    rng = random.Random(9)
    short = lambda n, most: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, most))) for _ in range(n))
    texts = []
    for i in range(200):
        passage = short(50 + i % 11, 1 + i % 5)
        texts += [" ".join([short(20, 6), passage, short(20, 6)]) for _ in range(2)]
    found = {(r.doc_id, r.other_id) for r in find(_frame(spark, texts)).collect()}
    assert {(i, i + 1) for i in range(0, len(texts), 2)} <= found


@pytest.mark.parametrize("min_words", [14, 20, 50])
def test_chunks_vary_and_an_insertion_moves_only_those_nearby(min_words):
    text = _text(random.Random(18), 3000).split()

    def cut(words):
        (w,) = read_words(pa.array([" ".join(words)]))
        _, _, start, end, *_ = chunks.cut(w, min_words)
        return {tuple(words[a:b]) for a, b in zip(start, end)}

    before, after = cut(text), cut([*text[:1500], "inserted", *text[1500:]])
    assert len({len(c) for c in before}) > 1 and max(map(len, before)) <= min_words
    near = text[1500 - 2 * min_words : 1500 + 2 * min_words]
    assert all(" ".join(c) in " ".join(near) for c in before - after)
    for at in range(0, 2900, 7):  # every passage holds a whole chunk, wherever it stands
        passage = text[at : at + min_words]
        assert cut(["x", *passage, "a", "b"]) & cut(["some", "others", *passage, "zz", "y"]) & {tuple(passage[i:j]) for i in range(min_words) for j in range(i + 1, min_words + 1)}


@pytest.mark.parametrize("find", [chunks.repeated_chunks, suffixes.repeated_suffixes])
def test_fragments_in_documents_between_hide_no_passage(spark, find):
    rng = random.Random(8)
    texts = []
    for _ in range(40):
        words = _text(rng, 50).split()
        for part in (words, words[:45], words[1:], words[:49], words[3:], words):
            texts.append(" ".join([_text(rng, 30), *part, _text(rng, 30)]))
    found = {(r.doc_id, r.other_id) for r in find(_frame(spark, texts)).collect() if r.words >= 50}
    assert {(i, i + 5) for i in range(0, len(texts), 6)} <= found


@pytest.fixture(params=[10_000, 0], ids=["in place", "by join"])
def cut_lines(request):
    return lambda docs, sites: lines.without_boilerplate(docs, min_sites=sites, most_in_place=request.param)


def test_boilerplate_goes_and_copies_stay(spark, cut_lines):
    rng = random.Random(2)
    texts = [_text(rng, 30) + "\n  all rights reserved\n\n" + _text(rng, 20) for _ in range(12)] + ["all rights reserved", None, ""]
    rows = {r.doc_id: r for r in cut_lines(_frame(spark, texts, lambda i: f"site{i}"), 10).collect()}
    for i in range(12):
        assert rows[i].text == texts[i].replace("  all rights reserved\n", "") and rows[i].removed_lines == 1
    assert [rows[i].text for i in (12, 13, 14)] == texts[12:]
    few = cut_lines(_frame(spark, texts, lambda i: f"site{i % 9}"), 10)
    assert few.where("removed_lines > 0").count() == 0


def test_boilerplate_goes_from_short_pages_and_once_a_row(spark, cut_lines):
    rng = random.Random(11)
    notice = "all rights reserved by the owners of this page and of all others"
    pages = [_text(rng, 60) + "\n" + notice for _ in range(12)]
    article = [_text(rng, 12) for _ in range(8)]
    copied = ["\n".join([*article[:i % 8], _text(rng, 12), *article[i % 8 + 1:]]) for i in range(12)]  # each has another line changed
    texts = pages + ["short page\n" + notice] + copied
    frame = _frame(spark, texts, lambda i: f"site{i % 13}")
    again = frame.where("doc_id = 0")
    rows = cut_lines(frame.unionByName(again).unionByName(again), 10).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r.text, r.removed_lines) == ((texts[r.doc_id].replace("\n" + notice, ""), 1) if r.doc_id < 13 else (texts[r.doc_id], 0))


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    texts = [_text(rng, rng.randint(1, 200)) for _ in range(300)] + [None, ""]
    rows = mixing.mix(_frame(spark, texts, lambda i: [None, "a", "b", "c"][i % 4 if i % 40 else 1])).collect()
    by = {}
    for r in rows:
        assert r.taken == r.size * r.copies and r.copies <= 3
        by.setdefault(r.source_size, []).append(r)
    assert sum(r[0].target for r in by.values()) == pytest.approx(sum(by))
    for size, group in by.items():
        assert group[0].target <= 3 * size + 1e-6
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, abs=20)


def test_mixed_documents_meet_the_targets(spark):
    rng = random.Random(14)
    texts = [_text(rng, rng.randint(1, 200)) for _ in range(900)] + [None, ""]
    docs = _frame(spark, texts, lambda i: [None, "a", "b", "c"][i % 4 if i % 40 else 1])
    taken, size = {}, {}
    for r in mixing.mixed(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
    targets = {r.source: r.target for r in mixing.source_targets(docs.select("source", F.size(F.split("text", " ")).alias("size")).where("text != ''")).collect()}
    assert taken.keys() == targets.keys()
    assert all(taken[s] == pytest.approx(targets[s], abs=200) for s in targets)


ODD_COLUMNS = ["doc", "row", "row_id", "cut", "cut_lines", "kept", "minor", "step", "of", "filled", "copies", "mix_row", "line", "unclear_id"]


@pytest.mark.parametrize("stage", [corpus_pipeline.known_language, corpus_pipeline.boilerplate_lines, corpus_pipeline.near_duplicates, corpus_pipeline.source_weights], ids=lambda f: f.__name__)
def test_stages_leave_other_columns_alone(spark, stage):
    rng = random.Random(15)
    texts = [_text(rng, 60) + "\nall rights reserved by their owners" for _ in range(24)]
    rows = [(None if i < 3 else 5 if i < 6 else i, t, None, f"s{i % 12}", len(t), *[f"{c} {i}" for c in ODD_COLUMNS]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in ODD_COLUMNS))
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    names = {tuple(r)[5:] for r in found.collect()}
    assert names <= {r[5:] for r in rows} and (len(names) == 24 or stage is corpus_pipeline.source_weights)
    assert stage(spark, docs.where("false"), "").count() == 0


def test_languages_are_filled_in(spark):
    rng = random.Random(16)
    texts = [" ".join("".join(rng.choices("abcdeé" if i % 2 else "vwxyzü", k=5)) for _ in range(8)) for i in range(100)] + [None, "12 !!"]
    rows = language.with_language(_frame(spark, texts, lang=lambda i: None if i < 20 else "aa" if i % 2 else "bb")).collect()
    assert {r.doc_id: r.lang for r in rows} == {i: "aa" if i % 2 else "bb" for i in range(100)}


def test_the_whole_preparation_of_a_small_corpus(spark, tmp_path):
    rng = random.Random(17)
    texts = [_text(rng, 60) for _ in range(40)]
    rows = [(i if i % 5 else None, t, None, "s", len(t or "")) for i, t in enumerate([*texts, texts[1], None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.words for r in packed) == 60 * 40


def test_packed_bins_hold_every_word_once_without_conflicts(spark, copies):
    texts = copies + copies[:12]
    source = lambda i: None if i % 5 == 0 else f"s{i % 2}"
    rows = packing.pack(_frame(spark, texts, source), capacity=200, per_source=2).collect()
    spans, bins = {}, {}
    for r in rows:
        spans.setdefault(r.doc_id, []).append((r.first_word, r.words))
        bins.setdefault(r.bin_id, []).append(r)
    for i, text in enumerate(texts):
        at = 0
        for first, n in sorted(spans.get(i, [])):
            assert first == at
            at += n
        assert at == len((text or "").split())
    for group in bins.values():
        assert sum(r.words for r in group) <= 200
        assert len({texts[r.doc_id] for r in group}) == len(group)
        names = [source(r.doc_id) for r in group]
        assert max(names.count(n) for n in names) <= 2


def test_near_copies_share_no_sequence(spark):
    rng = random.Random(19)
    texts = []
    for _ in range(8):
        words = _text(rng, 90).split()
        texts += [" ".join(words), " ".join([*words, "more"]), " ".join(words[1:])]
    rows = [(i if i % 3 else None, t, f"s{i}") for i, t in enumerate(texts)] + [(100 + i, t, "s") for i, t in enumerate(texts) if i % 3 == 0]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack(docs, groups=packing.near_copy_groups(docs), capacity=1000).collect()
    bins = {}
    for r in packed:
        bins.setdefault(r.bin_id, []).append(r.doc_id)
    assert len(packed) == len(rows)
    for ids in bins.values():
        families = [(i % 100) // 3 for i in ids if i is not None]
        assert len(set(families)) == len(families) and len(ids) <= 8


def test_rows_without_ids_spread_over_shards(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("s").alias("source"), F.when(F.col("id") < 1500, "same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    packed = packing.pack(docs, capacity=20, rows_per_shard=100).groupBy(F.shiftright("bin_id", 32).alias("shard")).agg(F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in packed) == 3000 and len(packed) == 30 and max(r.rows for r in packed) < 200


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    # 60 and 70 open bins; 30 fits the second exactly, but shares its cluster, so it goes to the first.
    assert packing.best_fit([70, 60, 30], [0, 1, 2], [5, 6, 5], 100, 9) == [0, 1, 1]
    assert packing.best_fit([70, 60, 30], [0, 1, 2], [5, 6, 7], 100, 9) == [0, 1, 0]


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdeé", "bb": "vwxyzü"}
    texts = [" ".join("".join(rng.choices(letters["aa" if i % 2 else "bb"], k=5)) for _ in range(8)) for i in range(200)] + [None, "", "12 !!", "İ"]
    rows = {r.doc_id: r for r in language.identify(_frame(spark, texts, lang=lambda i: "aa" if i % 2 else "bb")).collect()}
    assert all(rows[i].lang_pred == ("aa" if i % 2 else "bb") and 0 <= rows[i].score <= 1 for i in range(200))
    assert [rows[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3 and rows[203].lang_pred != "und"
    assert {r.lang_pred for r in language.identify(_frame(spark, texts, lang=lambda i: None)).collect()} == {"und"}


def test_toxic_documents_are_found_when_held_out(spark):
    rng = random.Random(6)
    insults = ["grobian", "grobianer", "flegel"]  # made-up labels for invented texts
    texts, toxic = [], []
    for i in range(400):
        words = _text(rng, 60).split()
        if i % 4 == 0:
            for at in (5, 25, 45):
                words[at] = rng.choice(insults) + ","
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    labels = spark.createDataFrame([*enumerate(toxic), (9, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(_frame(spark, [*texts, None, ""]), labels).collect()
    assert all(r.predicted == (toxic[r.doc_id] if r.doc_id < 400 else 0) and 0 <= r.score <= 1 for r in rows)
    none = toxicity.score_toxicity(_frame(spark, texts[:9]), labels.where("false")).collect()
    assert len(none) == 9 and not any(r.predicted for r in none)


def test_insults_do_not_depend_on_how_many_tasks_count(spark):
    rng = random.Random(10)
    rows = [(_text(rng, 20) + (f" grobian{i % 8}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(160)]  # made-up insults

    def counts(parts):
        found = spark.createDataFrame(rows, "text string, toxic int").repartition(parts).mapInArrow(toxicity._beginnings, "beginning long, toxic long, other long")
        return {tuple(r) for r in found.groupBy("beginning").agg(F.sum("toxic"), F.sum("other")).collect()}

    assert counts(1) == counts(16)


def test_grammar_reads_clauses():
    insult, threat, target, negation, report = toxicity.INSULT, toxicity.THREAT, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT
    assert toxicity.clause((insult,)) == (1, 0, 0, 0, 0)
    assert toxicity.clause((target, insult, insult)) == (0, 2, 0, 0, 0)
    assert toxicity.clause((negation, insult)) == (0, 0, 0, 0, 1)
    assert toxicity.clause((report, target, threat)) == (0, 0, 0, 0, 1)
    assert toxicity.clause((target, threat)) == (0, 0, 0, 1, 0)


def test_grammar_equals_a_plain_reading():
    insult, threat, target, negation, report = toxicity.INSULT, toxicity.THREAT, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT
    for n in range(1, 6):
        for said in itertools.product((insult, threat, target, negation, report), repeat=n):
            counts, denied, reported = [0] * 5, False, False
            aimed = int(target in said)
            for symbol in said:
                if symbol in (insult, threat):
                    if denied or reported:
                        counts[4] += 1
                    elif symbol == insult:
                        counts[aimed] += 1
                    else:
                        counts[2 + aimed] = 1
                    denied = False
                denied |= symbol == negation
                reported |= symbol == report
            assert toxicity.clause(said) == tuple(counts), said


def test_held_out_labels_teach_nothing(spark):
    rng = random.Random(20)
    texts = [_text(rng, 30) + (" grobian" if i % 4 == 0 else "") for i in range(200)]  # a made-up insult
    docs, held = _frame(spark, texts), lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    scores = []
    for lie in (False, True):
        labels = spark.createDataFrame([(i, int((i % 4 == 0) != (lie and held(i)))) for i in range(200)], "doc_id long, toxic int")
        found = toxicity.score_toxicity(docs, labels).collect()
        assert all(r.held_out == held(r.doc_id) for r in found)
        scores.append({r.doc_id: round(r.score, 9) for r in found})
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 1


def test_vector_searches_against_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 16)).astype(np.float32)
    x[50:90] = x[49]
    bad = [(1000, None), (1001, []), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, x[0].tolist())]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<float>")
    whole = np.floor(256 * x.astype(float))
    exact = {}
    for r in vectors.largest_products(frame.where("vec_id is null or vec_id != 1020")).orderBy("query_id", "rank").collect():
        exact.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert exact == {q: sorted(((i, int(s)) for i, s in enumerate(whole @ whole[q]) if i != q), key=lambda p: (-p[1], p[0]))[:5] for q in range(0, 400, 50)}
    near, hits = vectors.nearest(frame).collect(), 0
    for r in near:
        scores = x.astype(float) @ x[r.query_id].astype(float)
        scores[r.query_id] = -np.inf
        assert r.score == pytest.approx(scores[r.vec_id])
        hits += r.score >= np.sort(scores)[-20] - 1e-9
    assert len(near) == 20 * 20 and hits >= 0.9 * len(near)


def test_short_vectors_are_not_read_once_longer_ones_suffice(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Lengths fall by a thousand; equal, zero, opposite and shorter rows are among them.
    x = rng.normal(size=(900, 8)) * np.geomspace(40, 0.04, 900)[:, None]
    x[100], x[350], x[400], x[650] = x[99], 0, -x[0], x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, v.tolist()) for i, v in enumerate(rng.normal(size=(7, 3)))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    planned, open_blocks = [], vectors.open_blocks

    def watched(rows, queries):
        pairs = open_blocks(rows, queries)
        planned.append((pairs.count(), rows.select("width", "block").distinct().count() * queries.select("queries").distinct().count()))
        return pairs

    monkeypatch.setattr(vectors, "open_blocks", watched)
    found = {}
    for r in vectors.largest_products(frame, block=60, query_block=6).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = [np.floor(256 * np.array(v)).astype(np.int64) for _, v in rows]
    for q in range(0, len(rows), 50):
        scores = [(i, int(v @ whole[q])) for i, v in enumerate(whole) if i != q and len(v) == len(whole[q])]
        assert found[q] == sorted(scores, key=lambda p: (-p[1], p[0]))[:5]
    (compared, every), = planned
    assert compared < every / 2


@pytest.mark.parametrize("search", [vectors.nearest, vectors.largest_products])
def test_repeated_vectors_count_once(spark, search):
    x = np.random.default_rng(8).normal(size=(60, 8)).tolist()
    rows = [(i, v) for i, v in enumerate(x)]
    once, twice = (spark.createDataFrame(r, "vec_id long, embedding array<float>") for r in (rows, rows + rows[:30] + rows[:1]))
    found = search(twice).orderBy("query_id", "rank").collect()
    assert found == search(once).orderBy("query_id", "rank").collect()
    assert len({(r.query_id, r.vec_id) for r in found}) == len(found) > 0
    assert search(once.where("false")).count() == 0


OPERATORS = {
    "near copies": nearcopies.near_copies, "chunks": chunks.repeated_chunks, "suffixes": suffixes.repeated_suffixes, "lines": lines.without_boilerplate,
    "mix": mixing.mix, "pack": packing.pack, "language": language.identify,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_of_nulls(spark, name):
    assert OPERATORS[name](_frame(spark, [])).count() == 0
    nulls = spark.createDataFrame([(None,) * 7, (None,) * 7, (1, None, None, None, None, None, None)], SCHEMA)
    OPERATORS[name](nulls).collect()
