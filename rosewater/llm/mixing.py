"""Mixing of sources to target weights by pivotal rounding.

Every source gets a target number of words, and each of its documents the same expected
number of copies. The whole part of that number is taken at once; the fractional parts
are rounded in dependence on each other. Two documents at a time play against each
other: words move from one to the other at random, in proportions that keep every
document's expectation and the pair's total, until one of them is taken or left whole.
The undecided one meets the next document. Of two documents the shorter one is decided, so
a long one would stay open to the end; it therefore plays against the rest of its bucket at
once, each giving or taking its part, and is decided first. A source thus takes its target
within the length of a short document, unless the others cannot make up for a long one.

The games run in parallel over buckets of a few thousand documents. What each bucket
leaves undecided plays on in the next level of a reduction tree, so no task sees more
than one bucket however large a source is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

BUCKET_ROWS = 2000
SHORT = 0.1
DEFAULT_WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source, n_docs, source_size, target`` for documents ``sizes(source, size)``.

    Sources in code point order, NULL last, take ``weights`` in turn and split ``share``
    times the total size by them. No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight. Such targets are ``min(cap, level * weight)``
    with one level for all, found by going through the sources in the order in which a
    rising level reaches their caps.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumns(
        {
            "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1),
            "cap": F.col("source_size") * F.lit(float(most)),
        }
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    others = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) * F.lit(float(share)) - capped) / others
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(everyone))
        .select(
            "source",
            "n_docs",
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def settle_long(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rounds the chances of documents longer than ``SHORT`` times the mean, longest first.
    What a document gains or loses comes from all that are still open, so that
    ``sum(sizes * chances)`` and everyone's expectation are kept. If the others can make up
    for a document one way only, it goes that way; if neither, it stays open."""
    out = chances.copy()
    order = np.argsort(-sizes, kind="stable")
    order = order[(out[order] > 0) & (out[order] < 1)]
    luck = rng.random(len(order))
    for n in range(int((sizes[order] > SHORT * sizes[order].mean()).sum()) if len(order) else 0):
        i, rest = order[n], order[n + 1 :]
        p, q = out[i], out[rest]
        if not 0 < p < 1:
            continue
        most = np.minimum(q / (1 - p), (1 - q) / p)
        room = sizes[rest] @ most
        if room >= sizes[i]:
            part = most * (sizes[i] / room)
            out[rest] = np.clip(q - (1 - p) * part if luck[n] < p else q + p * part, 0, 1)
            out[i] = float(luck[n] < p)
        elif sizes[rest] @ (1 - q) >= p * sizes[i]:
            out[rest] = np.minimum(q + (1 - q) * (p * sizes[i] / (sizes[rest] @ (1 - q))), 1)
            out[i] = 0.0
        elif sizes[rest] @ q >= (1 - p) * sizes[i]:
            out[rest] = np.maximum(q - q * ((1 - p) * sizes[i] / (sizes[rest] @ q)), 0)
            out[i] = 1.0
    return out


def play(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Rounds ``chances`` to 0 or 1 with ``sum(sizes * chances)`` kept, but for one document:
    its chance stays a fraction and its index is returned, or -1 if none is left."""
    out = settle_long(sizes, chances, rng)
    luck = rng.random(len(out))
    open_at = -1
    for i in np.flatnonzero((out > 0) & (out < 1)).tolist():
        if open_at < 0:
            open_at = i
            continue
        a, b, p, q = sizes[open_at], sizes[i], out[open_at], out[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if luck[i] * (up + down) < down:
            first_done = (1 - p) * a <= q * b
            p, q = (1.0, q - up / b) if first_done else (p + up / a, 0.0)
        else:
            first_done = p * a <= (1 - q) * b
            p, q = (0.0, q + down / b) if first_done else (p - down / a, 1.0)
        out[open_at], out[i] = p, q
        open_at = i if first_done else open_at
        if not 0 < out[open_at] < 1:
            open_at = -1
    return out, open_at


def _round_level(rows: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    """Plays within each ``(source, bucket)``. A last level decides its open document too: it
    is taken if that brings the source nearer to its target."""

    def bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "row_key", "nth"], ascending=False, kind="stable")
        state = [seed, level, int(rows["bucket"].iloc[0]), int(rows["row_key"].iloc[0]) & (2**63 - 1)]
        rng = np.random.default_rng(state)
        chances, open_at = play(rows["size"].to_numpy(np.float64), rows["chance"].to_numpy(), rng)
        if last and open_at >= 0:
            chances[open_at] = float(chances[open_at] >= 0.5)
        return rows.assign(chance=chances)

    return rows.groupBy("source", "bucket").applyInPandas(bucket, rows.schema).checkpoint()


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, the number
    of times the mix takes the document. ``targets`` are options of :func:`source_targets`.

    The same documents give the same mix, in whatever order they arrive. Documents without
    words add nothing to any target and are left out (0 copies). Repeated rows are
    documents of their own. The added columns take the place of columns of their names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row_key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    narrow = docs.select("source", word_count(F.col("text")).alias("size"), row_key.alias("row_key"))
    narrow = narrow.withColumn("nth", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    sizes = narrow.checkpoint()
    goals = source_targets(sizes, **targets).checkpoint()

    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sizes.join(goals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source",
        "size",
        "row_key",
        "nth",
        F.floor(expected).cast("int").alias("whole"),
        (expected - F.floor(expected)).alias("chance"),
        F.ceil(F.col("n_docs") / BUCKET_ROWS).alias("buckets"),
        F.lit(0).cast("long").alias("bucket"),
    )
    most = goals.agg(F.max("n_docs")).first()[0] or 0
    settled, level, is_open = [], 0, (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        last = most <= BUCKET_ROWS
        spread = F.pmod(F.xxhash64("row_key", "nth", F.lit(level)), F.col("buckets"))
        played = _round_level(rows.withColumn("bucket", spread), level, last, seed)
        settled.append(played.where(~is_open))
        if last:
            break
        rows = played.where(is_open).withColumn("buckets", F.ceil(F.col("buckets") / BUCKET_ROWS))
        most, level = -(-most // BUCKET_ROWS), level + 1
    decided = settled[0]
    for more in settled[1:]:
        decided = decided.unionByName(more)
    # Equal rows are interchangeable: they share their copies out by number.
    copies = decided.groupBy("row_key", "source", "size").agg(
        F.sum(F.col("whole") + F.col("chance")).cast("long").alias("all_copies"), F.count(F.lit(1)).alias("rows")
    )
    totals = goals.select(F.col("source").alias("of"), "source_size", "target")
    copies = copies.join(totals, F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
    added = ["size", "source_size", "target", "copies"]
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    more = (nth <= F.col("all_copies") % F.col("rows")).cast("int")
    return (
        docs.withColumn("row_key", row_key)
        .drop(*added)
        .join(copies, "row_key")
        .withColumn("copies", (F.floor(F.col("all_copies") / F.col("rows")) + more).cast("int"))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *added)
    )


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does the training mix take each document? Sources share one and a half
    times the corpus by their weights, and none is repeated more than twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
