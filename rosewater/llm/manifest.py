"""A Merkle manifest of a data set, with a proof for every row.

Each row is a leaf: the SHA-256 of its fields. The leaves of a source are ordered by id and
hashed in runs of ``RUN`` until one digest remains, the source's subroot; the subroots are
hashed in the same way up to the root. Who knows the root can check a row with the digests
beside its path alone, and who knows a subroot can check a source without the others.

A tree is worked on in superblocks of ``BLOCK`` neighbouring nodes. On the way up a
superblock becomes one node of the next layer, so the layers shrink quickly and the largest
source is as many superblocks as it needs. On the way down the nodes of a superblock are
cogrouped with the outer nodes that its path to the root requires: one task finishes the
local reduction, joins the local siblings with the outer ones to whole proofs and folds
the rows as they are now into the root that they lead to. No task holds more than a
superblock and its path.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.llm.url_trust import LOWER, UPPER
from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

RUN = 16
BLOCK = RUN**2
PATHS = "tree string, pos long, subroot string, root string, lefts array<string>, rights array<string>"
PROOFS = "id long, leaf string, subroot string, root string, proof string, folded_root string"


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256."""
    return sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: each field as ``-`` if NULL, else its length in UTF-8 bytes, a colon
    and its text, so that no two rows of different fields read alike."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place in their ``tree`` from 0, and ``n``, the tree's number
    of rows. Rows are sorted in ranges; a tree's earlier ranges give the places before."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = ordered.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n")
    )
    return ordered.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("pos"), "n")


def _hashed_runs(digests: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(RUN))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(digests, i, RUN), "").cast("binary"), 256))


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes(tree, pos, n, digest)`` and the layers above, each with one node for a
    superblock of the last, up to the one where every tree has a single node."""
    layers, most = [nodes], nodes.agg(F.max("n")).first()[0] or 1
    while most > 1:
        block = F.floor(F.col("pos") / BLOCK)
        members = layers[-1].groupBy("tree", "n", block.alias("pos")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("digest")))).alias("members")
        )
        members = members.withColumn("runs", F.when(F.col("n") > 1, _hashed_runs(F.col("members.digest"))))
        top = F.when(F.col("n") > RUN, _hashed_runs(F.col("runs"))).otherwise(F.coalesce("runs", "members.digest"))
        above = members.select("tree", "pos", F.ceil(F.col("n") / BLOCK).alias("n"), F.element_at(top, 1).alias("digest"))
        layers.append(above.checkpoint())
        most = -(-most // BLOCK)
    return layers


def local_paths(digests: list[str], n: int) -> list[tuple[list[str], list[str]]]:
    """For each node of a superblock the digests to its left and right, joined for each run on
    its way up to the superblock's own node. ``n`` is the number of nodes in the layer."""
    paths: list[tuple[list[str], list[str]]] = [([], []) for _ in digests]
    width, level = 1, digests
    for _ in range(0 if n == 1 else 1 if n <= RUN else 2):
        for i, (lefts, rights) in enumerate(paths):
            at = i // width
            start = at - at % RUN
            lefts.append("".join(level[start:at]))
            rights.append("".join(level[at + 1 : start + RUN]))
        level = [digest("".join(level[i : i + RUN])) for i in range(0, len(level), RUN)]
        width *= RUN
    return paths


def fold(leaf: str, lefts: list[str], rights: list[str]) -> str:
    """The root that ``leaf`` leads to with the digests beside its path."""
    for left, right in zip(lefts, rights):
        leaf = digest(left + leaf + right)
    return leaf


def _cogrouped(nodes: DataFrame, outer: DataFrame, work, schema: str) -> DataFrame:
    blocks = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(work, schema)


def _open(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The whole path of each node of a superblock, for the layer below."""
    nodes, above = nodes.sort_values("pos"), outer.iloc[0]
    paths = local_paths(nodes["digest"].tolist(), nodes["n"].iloc[0])
    return pd.DataFrame(
        {
            "tree": nodes["tree"],
            "pos": nodes["pos"],
            "subroot": above["subroot"],
            "root": above["root"],
            "lefts": [[*lefts, *above["lefts"]] for lefts, _ in paths],
            "rights": [[*rights, *above["rights"]] for _, rights in paths],
        }
    )


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The proof of each leaf of a superblock, and the root its row leads to now."""
    leaves, above = leaves.sort_values("pos"), outer.iloc[0]
    outside = "".join(left + right for left, right in zip(above["lefts"], above["rights"]))
    paths = local_paths(leaves["digest"].tolist(), leaves["n"].iloc[0])
    roots: dict[str, str] = {}
    folded = []
    for now, path in zip(leaves["now"], paths):
        top = fold(now, *path)
        if top not in roots:
            roots[top] = fold(top, above["lefts"], above["rights"])
        folded.append(roots[top])
    return pd.DataFrame(
        {
            "id": leaves["id"].astype("Int64"),
            "leaf": leaves["digest"],
            "subroot": above["subroot"],
            "root": above["root"],
            "proof": [digest("".join(a + b for a, b in zip(*path)) + outside) for path in paths],
            "folded_root": folded,
        }
    )


def prove(leaves: DataFrame) -> DataFrame:
    """``id, leaf, subroot, root, proof, folded_root`` for every row of ``leaves(source, id,
    digest, now)``, where ``digest`` is the row's leaf in the manifest and ``now`` its leaf at
    the time of the check.

    ``proof`` is the digest of all digests beside the leaf's path, ``folded_root`` the root
    that ``now`` leads to with them. NULL sources are a source of their own and come first,
    as do rows without an id; rows sharing an id are ordered by their digest. An empty table
    has no root and gives no rows.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    narrow = leaves.select(tree.alias("tree"), "id", "digest", "now").checkpoint()
    rows = _numbered(narrow, "id", "digest").checkpoint()
    of_sources = _layers(rows.select("tree", "pos", "n", "digest"))

    subroots = of_sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    subroots = _numbered(subroots, "member").checkpoint()
    of_root = _layers(subroots.select("tree", "pos", "n", "digest"))
    none = F.array().cast("array<string>")
    root = F.col("digest")
    path = of_root[-1].select("tree", "pos", root.alias("subroot"), root.alias("root"), none.alias("lefts"), none.alias("rights"))
    for layer in of_root[-2::-1]:
        path = _cogrouped(layer, path, _open, PATHS)
    path = path.drop("subroot", "tree").join(subroots.select("pos", "member", F.col("digest").alias("subroot")), "pos")
    path = path.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("pos"), "subroot", "root", "lefts", "rights")
    for layer in of_sources[-2:0:-1]:
        path = _cogrouped(layer, path, _open, PATHS)
    return _cogrouped(rows, path, _prove, PROOFS)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the manifest notice a changed document? Proves every document against the root;
    a fifth of them, drawn by id, is checked with its text in lower case."""
    docs = read_table(spark, data_dir, "documents")
    text = F.col("text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*others, text)
    now = F.when(changed, row_digest(*others, F.translate(text, UPPER, LOWER)))
    proofs = prove(
        docs.select("source", F.col("doc_id").alias("id"), leaf.alias("digest"), now.alias("now")).withColumn(
            "now", F.coalesce("now", "digest")
        )
    )
    return proofs.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
