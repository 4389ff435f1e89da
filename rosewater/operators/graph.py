"""Iterative algorithms on the reviewer-product graph, as DataFrame loops.

The graph is bipartite: authors on one side, products on the other, an edge per
distinct (author, product) pair. Every iteration is a join of the edge list with
one side's current values and a grouped aggregate into the other side, so a hot
product or a prolific author is handled by map-side partial aggregation and, in the
join, by adaptive skew splitting of the edge side (the value side has one row per
node). Each round's values are checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor recompute only the latest round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosewater.session import ensure_checkpoint_dir


def _persist_round(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(
    edges: DataFrame, products: DataFrame, max_rounds: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Labels every node with the smallest product id of its connected component.

    ``edges`` has ``author_id`` and ``product_id`` (distinct, both non-NULL);
    ``products`` lists every product node, isolated ones included. Labels spread
    by alternating minimum steps (products to authors, authors to products) until
    no product label changes. Returns ``(author_labels, product_labels)``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _persist_round(edges)
    labels = _persist_round(products.select("product_id", F.col("product_id").alias("label")))
    for _ in range(max_rounds):
        author_labels = (
            edges.join(labels, "product_id").groupBy("author_id").agg(F.min("label").alias("label"))
        )
        pulled = edges.join(author_labels, "author_id").groupBy("product_id").agg(
            F.min("label").alias("pulled")
        )
        new = _persist_round(
            labels.join(pulled, "product_id", "left").select(
                "product_id", F.least("label", F.coalesce("pulled", "label")).alias("label")
            )
        )
        changed = new.alias("n").join(labels.alias("o"), "product_id").where(
            F.col("n.label") != F.col("o.label")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still changed after {max_rounds} rounds")
    author_labels = _persist_round(
        edges.join(labels, "product_id").groupBy("author_id").agg(F.min("label").alias("label"))
    )
    return author_labels, labels


class _Rounds:
    """Checkpoints every round's values. A round's plan refers to the previous
    round's values on both sides, so without cutting the plan each round it would
    double in size; the checkpoint files also let a lost executor resume from the
    latest round instead of recomputing the whole loop."""

    def keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    authors: DataFrame,
    products: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 1000,
) -> tuple[DataFrame, DataFrame]:
    """PageRank of an undirected bipartite graph, to its fixed point.

    A node passes ``damping`` of its rank equally to its neighbours; nodes without
    edges spread theirs over all nodes; every node also receives
    ``(1 - damping) / N``. Only products can lack edges (an author exists through a
    review), and all of them share one rank, whose fixed-point value has a closed
    form; their total is therefore a constant of the iteration.

    Author ranks are a function of product ranks, so a round maps product ranks to author
    ranks and back. As edges go both ways, that map shrinks every error by a factor between
    0 and ``damping ** 2``. Chebyshev's iteration uses this: it weighs each round's ranks
    with the two before and needs about 20 rounds where plain repetition needs 70, and every
    round shuffles the edges. Rounds end when ranks differ from what their neighbours pass
    them by less than ``tol`` in all. Returns ``(author_ranks, product_ranks)`` with columns
    ``rank`` and ``degree``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _persist_round(edges)
    p_deg = _persist_round(
        products.join(edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("degree")), "product_id", "left")
        .select("product_id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
    )
    n = authors.count() + p_deg.count()
    n_isolated = p_deg.where(F.col("degree") == 0).count()
    base = (1.0 - damping) / n
    isolated_rank = base / (1.0 - damping * n_isolated / n)
    spread = damping * n_isolated * isolated_rank / n

    def received(inflow: Column) -> Column:
        return F.lit(base + spread) + F.lit(damping) * F.coalesce(inflow, F.lit(0.0))

    def author_ranks(ranks: DataFrame) -> DataFrame:
        share = ranks.where(F.col("degree") > 0).select("product_id", (F.col("rank") / F.col("degree")).alias("share"))
        inflow = edges.join(share, "product_id").groupBy("author_id")
        return inflow.agg(received(F.sum("share")).alias("rank"), F.count(F.lit(1)).alias("degree"))

    spread_of_errors = damping**2 / (2.0 - damping**2)
    step = 2.0 / (2.0 - damping**2)
    p_rank = _persist_round(p_deg.select("*", F.lit(1.0 / n).alias("rank"), F.lit(1.0 / n).alias("before")))
    done, weight, off = 0, 1.0, float("inf")
    while off >= tol:
        if done >= max_rounds:
            raise RuntimeError(f"ranks still off by {off} after {done} rounds")
        share = author_ranks(p_rank).select("author_id", (F.col("rank") / F.col("degree")).alias("share"))
        inflow = edges.join(share, "author_id").groupBy("product_id").agg(F.sum("share").alias("inflow"))
        change, before = received(F.col("inflow")) - F.col("rank"), F.col("before")
        p_rank = _persist_round(
            p_rank.join(inflow, "product_id", "left").select(
                "product_id",
                "degree",
                (before + F.lit(weight) * (F.col("rank") + F.lit(step) * change - before)).alias("rank"),
                F.col("rank").alias("before"),
                F.abs(change).alias("off"),
            )
        )
        off = p_rank.agg(F.sum("off")).first()[0] or 0.0
        done += 1
        weight = 1.0 / (1.0 - spread_of_errors**2 * (weight if done > 1 else 2.0) / 4.0)
    a_rank = authors.join(author_ranks(p_rank), "author_id", "left").select(
        "author_id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"), F.coalesce("rank", received(F.lit(0.0))).alias("rank")
    )
    a_rank, p_rank = _persist_round(a_rank), p_rank.select("product_id", "degree", "rank")
    total = (a_rank.agg(F.sum("rank")).first()[0] or 0.0) + (p_rank.agg(F.sum("rank")).first()[0] or 0.0)
    scale = 1.0 / total if total else 1.0
    return (
        a_rank.withColumn("rank", F.col("rank") * F.lit(scale)),
        p_rank.withColumn("rank", F.col("rank") * F.lit(scale)),
    )


def ridge_offsets(
    cells: DataFrame,
    mu: float,
    lam: float,
    row_key: str,
    col_key: str,
    tol: float = 1e-12,
    max_rounds: int = 2000,
) -> tuple[DataFrame, DataFrame]:
    """Exact minimiser of ``sum (r - mu - a[row] - b[col])^2 + lam * (|a|^2 + |b|^2)``.

    ``cells`` holds one row per (row, col) pair with ``n`` (ratings) and ``s`` (their
    sum). Alternating exact updates of ``b`` given ``a`` and ``a`` given ``b`` (block
    coordinate descent) converge to the unique minimum of this strictly convex
    problem; iteration stops when no offset moves by more than ``tol``. Returns
    ``(a, b)`` with columns ``<key>, offset``.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = _persist_round(cells)
    row_n = cells.groupBy(row_key).agg(F.sum("n").alias("total"))
    col_n = cells.groupBy(col_key).agg(F.sum("n").alias("total"))
    a = _persist_round(row_n.select(row_key, F.lit(0.0).alias("offset")))
    b = _persist_round(col_n.select(col_key, F.lit(0.0).alias("offset")))

    def solve(other: DataFrame, other_key: str, key: str, counts: DataFrame) -> DataFrame:
        resid = cells.join(other, other_key).groupBy(key).agg(
            F.sum(F.col("s") - F.col("n") * (F.lit(mu) + F.col("offset"))).alias("resid")
        )
        return counts.join(resid, key).select(key, (F.col("resid") / (F.col("total") + F.lit(lam))).alias("offset"))

    rounds = _Rounds()
    for _ in range(max_rounds):
        new_b = rounds.keep(
            solve(a, row_key, col_key, col_n).join(b.withColumnRenamed("offset", "old"), col_key)
        )
        new_a = rounds.keep(
            solve(new_b.drop("old"), col_key, row_key, row_n).join(a.withColumnRenamed("offset", "old"), row_key)
        )
        moved = max(
            new_b.agg(F.max(F.abs(F.col("offset") - F.col("old")))).first()[0] or 0.0,
            new_a.agg(F.max(F.abs(F.col("offset") - F.col("old")))).first()[0] or 0.0,
        )
        a, b = new_a.drop("old"), new_b.drop("old")
        if moved < tol:
            break
    else:
        raise RuntimeError(f"offsets still moved by {moved} after {max_rounds} rounds")
    return a, b
