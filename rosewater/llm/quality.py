"""A quality classifier over document statistics.

Documents are described by a few statistics of their characters and words, never by the
words themselves, so the classifier works in any language. Gradient-boosted trees learn
from histograms: every statistic is cut into bins once, and a split is found from the
summed gradients of each bin. The finished trees are flattened into arrays, one entry for
each node of a complete tree, and a whole batch of documents walks through all trees at
once in numpy.

The trees are fitted on about ``max_rows`` labelled documents at most, drawn evenly by a
hash of their ids; every document is scored from its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table

MAX_ROWS = 20_000
KEEP_FROM = 0.3

#: Characters whose share of the text is a statistic of its own.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|#$%&*<>{}[]\\/=+_~^@", b"\n")
STATISTICS = len(CLASSES) + 6


def statistics(text: str | None) -> list[float]:
    """Shares of character classes and of letters outside ASCII, then length, mean word
    length and how much words repeat. All are 0 for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    size, n = len(data), len(words)
    shares = [(size - len(data.translate(None, chars))) / size for chars in CLASSES]
    plain = sum(map(len, words))
    repeats = sum(map(eq, words, words[1:]))
    odd = size - len(data.decode().encode("ascii", "ignore"))
    return [*shares, odd / size, np.log(n), plain / n, repeats / n, len(set(words)) / n, len(set(words)) / n**0.75]


@dataclass
class Trees:
    """Complete binary trees of one depth. Entry ``[t, i]`` of ``feature`` and ``limit`` is
    inner node ``i`` of tree ``t``; its children are ``2i + 1`` (up to the limit) and
    ``2i + 2``. ``leaf`` holds the last level's values."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        n_trees, n_inner = self.feature.shape
        tree = np.arange(n_trees)[None, :]
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), n_trees), dtype=np.int64)
        for _ in range((n_inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.base + self.leaf[tree, node - n_inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Boosts ``trees`` trees on the logistic loss. Without rows of both labels the score is
    the share of label 1, smoothed by one row of each."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    n_inner = 2**depth - 1
    model = Trees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, n_inner), dtype=np.int64),
        np.full((trees, n_inner), np.inf),
        np.zeros((trees, n_inner + 1)),
    )
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            feature, cut = _best_splits(binned, node - first, width, slope, bend, bins)
            limit = np.array([edges[f][c] if c >= 0 else np.inf for f, c in zip(feature, cut)])
            model.feature[t, first : first + width], model.limit[t, first : first + width] = feature, limit
            at = node - first
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[at]] > limit[at])
        at = node - n_inner
        model.leaf[t] = rate * np.bincount(at, slope, n_inner + 1) / (np.bincount(at, bend, n_inner + 1) + 1)
        total += model.leaf[t][at]
    return model


def _best_splits(binned, at, width, slope, bend, bins) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``width`` nodes the statistic and bin with the greatest gain; bin -1 where
    no split gains anything."""
    best, feature, cut = np.full(width, 1e-6), np.zeros(width, dtype=np.int64), np.full(width, -1)
    for f in range(binned.shape[1]):
        key = at * bins + binned[:, f]
        left = [np.bincount(key, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, bend)]
        (g, h), (g_all, h_all) = left, [x[:, -1:] for x in left]
        gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
        gain[(h < 1) | (h_all - h < 1)] = 0
        top = gain.argmax(axis=1)
        better = gain[np.arange(width), top] > best
        best = np.where(better, gain[np.arange(width), top], best)
        feature, cut = np.where(better, f, feature), np.where(better, top, cut)
    return feature, cut


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Trees:
    """Fits the classifier on ``docs(doc_id, text)`` with ``labels(doc_id, quality)`` outside
    the held-out part. Of differing labels for one document the lowest counts; rows
    without a label, or with one but 0 and 1, are not learned from."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # The share bounds the broadcast and the sample on the driver.
    share = max_rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    @F.pandas_udf("array<double>")
    def statistics_of(text: pd.Series) -> pd.Series:
        return text.map(statistics)

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    sample = rows.select("doc_id", "quality", statistics_of("text").alias("row")).toPandas().sort_values("doc_id")
    table = np.array(sample["row"].tolist(), dtype=np.float64).reshape(-1, STATISTICS)
    return fit(table, sample["quality"].to_numpy(np.float64))


def scorer(model: Trees):
    """A column function from text to the probability that its quality is good."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        if len(text) == 0:
            return pd.Series([], dtype=np.float64)
        return pd.Series(model.score(np.array([statistics(t) for t in text])))

    return score


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document as training text? Scores from 0 to 1, with the documents
    marked that the classifier never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = scorer(train(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
