"""Near copies, sketches, neighbours and components against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rosewater.llm import fingerprints, jaccard_join, neighbours
from rosewater.llm.components import connected_components


def _components(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if i != j and x and 100 * len(x & y) >= 80 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_links_equal_brute_force(spark):
    # Made-up documents: groups of edited copies, short and empty texts.
    rng = random.Random(5)
    texts: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one")]
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(8, 120))]
        for _ in range(rng.randrange(1, 8)):
            copy = [w if rng.random() > 0.02 else "edited" for w in words]
            texts.append((len(texts), " ".join(copy)))
    docs = spark.createDataFrame(texts, "id long, text string")
    got = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_sets(docs).collect()}
    assert got == _components(texts)
    assert jaccard_join.similar_sets(docs.limit(0)).count() == 0


def test_family_larger_than_a_group(spark):
    # Made-up copies of one text, each with another word changed, and an unrelated text.
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join([*words[: i % 200], f"new{i}", *words[i % 200 + 1 :]])) for i in range(700)]
    docs = spark.createDataFrame([*texts, (5000, "an unrelated text of a few words")], "id long, text string")
    roots = {r.id: r.component_id for r in jaccard_join.similar_sets(docs).collect()}
    assert roots.pop(5000) == 5000 and set(roots.values()) == {0}


def test_tree_keeps_all_close_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) > 0.08], rng.integers(0, 2**63, 9, dtype=np.uint64)])) for _ in range(60)]
    found = set(zip(*[p.tolist() for p in jaccard_join.SignatureTree(sets).close_pairs(80)]))
    for i in range(60):
        for j in range(i + 1, 60):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                assert (i, j) in found


def test_components_of_a_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = connected_components(edges.repartition(7)).collect()
    assert len(rows) == 60 and {r.root for r in rows} == {0}


def test_sketches(spark):
    words = [f"w{i}" for i in range(2000)]
    # Made-up texts: a whole, its first half, a copy with other spacing, none.
    texts = [(1, " ".join(words)), (2, " ".join(words[:1000])), (3, "\n".join(words)), (4, None)]
    rows = {r.id: r.s for r in spark.createDataFrame(texts, "id long, text string").select("id", fingerprints.sketch(F.col("text")).alias("s")).collect()}
    assert rows[1] == rows[3] and rows[4] == []
    pair = spark.createDataFrame([(rows[2], rows[1])], "a array<bigint>, b array<bigint>")
    a, b = F.col("a"), F.col("b")
    like, part, both = pair.select(fingerprints.likeness(a, b), fingerprints.containment(a, b), fingerprints.merge(a, b)).first()
    assert abs(like - 0.5) < 0.1 and part > 0.98 and len(both) <= len(rows[1]) + 2


def test_parts_of_a_text_are_contained(spark):
    # Made-up text and short parts of it: most have no low hash, none may seem foreign.
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(words[i : i + n]), " ".join(words)) for i, n in enumerate([5, 6, 8, 12, 40] * 40)]
    df = spark.createDataFrame(rows, "id long, part string, whole string")
    part, whole = fingerprints.sketch(F.col("part")), fingerprints.sketch(F.col("whole"))
    sketches = df.select("id", part.alias("part"), whole.alias("whole")).cache()
    found = sketches.select("id", fingerprints.containment(F.col("part"), F.col("whole")).alias("c")).collect()
    assert {r.c for r in found} == {None, 1.0}
    assert all(r.c == 1.0 for r in found if r.id % 5 == 4)
    same = F.count_if(fingerprints.merge(F.col("part"), F.col("whole")) == F.col("whole"))
    assert sketches.agg(same).first()[0] == len(rows)


def test_next_document(spark):
    ids = [5, 300, 301, 70_000, 2**40, None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(docs).collect()}
    assert got == {i: f"text {n}" for i, n in zip(ids, [*ids[1:], ids[0]])}


def test_neighbours_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 4)
    monkeypatch.setattr(neighbours, "HELD_BLOCKS", 2)
    test_neighbours_equal_brute_force(spark)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(400, None, ""), (401, [0.0] * 16, ""), (402, [float("nan")] * 16, ""), (403, [None] * 16, ""), (None, [1.0] * 16, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5).collect()}
    wide = vectors.astype(np.float64)
    for q in range(0, 300, 20):
        scores = (wide * wide[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        assert [got[q, k] for k in range(1, 6)] == best
    assert len(got) == 15 * 5
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0
