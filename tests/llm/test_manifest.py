"""The manifest's proofs against a whole tree built in memory."""

from __future__ import annotations

from hashlib import sha256

from rosewater.llm import manifest


def _h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_h(*last[i : i + 16]) for i in range(0, len(last), 16)])
    return levels


def _beside(levels: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in levels[:-1]:
        start = i - i % 16
        out.append((level[start:i], level[i + 1 : start + 16]))
        i //= 16
    return out


def test_proofs_equal_a_tree_in_memory(spark):
    # Made-up leaves: a source of several superblocks, one of a single row, one without a name.
    sizes = {None: 3, "": 17, "a": 1, "é": 256, "hot": 4500, "z": 257}
    rows = [(s, i * 3 % 9001, _h(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    leaves = [(s, i, leaf, _h("changed") if i % 5 == 0 else leaf, "extra") for s, i, leaf in rows]
    df = spark.createDataFrame(leaves, "source string, id long, digest string, now string, pos string").repartition(5)
    got = {(r.subroot, r.id): r for r in manifest.prove(df).collect()}
    assert len(got) == len(rows)

    trees = {s: _levels([leaf for x, _, leaf in sorted(rows, key=lambda r: r[1]) if x == s]) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    top = _levels([trees[s][-1][0] for s in order])
    for place, s in enumerate(order):
        for i, (_, doc_id, leaf) in enumerate(sorted((r for r in rows if r[0] == s), key=lambda r: r[1])):
            row, path = got[trees[s][-1][0], doc_id], [*_beside(trees[s], i), *_beside(top, place)]
            folded = _h("changed") if doc_id % 5 == 0 else leaf
            for left, right in path:
                folded = _h(*left, folded, *right)
            assert (row.leaf, row.root, row.folded_root) == (leaf, top[-1][0], folded)
            assert (folded == row.root) == (doc_id % 5 != 0)
            assert row.proof == _h(*[x for left, right in path for x in left + right])


def test_odd_tables(spark):
    leaf = _h("x")
    # Made-up leaves: a single row, then repeated rows and rows without an id.
    schema = "source string, id long, digest string, now string"
    alone = manifest.prove(spark.createDataFrame([("a", 1, leaf, leaf)], schema)).first()
    assert (alone.subroot, alone.root, alone.proof, alone.folded_root) == (leaf, leaf, _h(), leaf)
    same = spark.createDataFrame([("a", 1, leaf, leaf)] * 40 + [(None, None, leaf, leaf)] * 2, schema)
    proofs = manifest.prove(same).collect()
    assert len(proofs) == 42 and all(r.folded_root == r.root for r in proofs)
    assert manifest.prove(same.limit(0)).count() == 0


def test_row_digest_tells_fields_apart(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "é")], "a string, b string")
    found = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [_h("1:a2:bc"), _h("2:ab1:c"), _h("-3:abc"), _h("1:-2:é")]
