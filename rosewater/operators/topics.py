"""Topics of texts by latent Dirichlet allocation, fitted by expectation maximisation.

Texts stay where they are and are read anew in each round. A task holds the weights of all
terms and a batch of texts, so memory follows from the number of terms, not of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How often a text's topics are weighed against its words in each round.
STEPS = 10


def mix_topics(texts: pd.DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of all texts in a row, how much of each belongs to every topic, and the
    topics of each text. ``texts`` has ``terms`` and ``counts``, arrays with an entry at least."""
    k = weights.shape[1]
    lengths = texts["terms"].map(len).to_numpy()
    starts, text = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(texts)), lengths)
    terms, counts = np.concatenate(texts["terms"].to_list()), np.concatenate(texts["counts"].to_list())
    likely, mixture = weights[terms], np.ones((len(texts), k))
    for _ in range(STEPS):
        parts = likely * mixture[text]
        parts *= (counts / parts.sum(axis=1))[:, None]
        mixture = np.add.reduceat(parts, starts, axis=0) + 1 / k
    return terms, parts, mixture


def fit_topics(texts: DataFrame, n_terms: int, k: int, rounds: int = 10, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``n_terms`` terms in ``k`` topics, fitted to all of ``texts(terms, counts)``,
    and the weights to use for :func:`main_topics`, where no term is impossible."""
    columns = [f"t{i}" for i in range(k)]
    weights = np.random.default_rng(seed).gamma(1.0, size=(n_terms, k)) + 1e-3
    for _ in range(rounds):

        def weigh(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros(weights.shape)
            for batch in filter(len, batches):
                terms, parts, _ = mix_topics(batch, weights)
                for topic in range(k):
                    total[:, topic] += np.bincount(terms, parts[:, topic], n_terms)
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=columns).assign(term=used)

        sums = texts.mapInPandas(weigh, ", ".join(f"{c} double" for c in columns) + ", term long")
        found = sums.groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        total = np.zeros((n_terms, k))
        total[found["term"].to_numpy(np.int64)] = found[columns].to_numpy()
        weights = (total + 1 / k) / (total.sum(axis=0) + len(found) / k + 1e-9)
    return total / np.maximum(total.sum(axis=0), 1e-300), weights


def main_topics(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``topic, n``: how many texts have each topic as their largest."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            n = np.bincount(mix_topics(batch, weights)[2].argmax(axis=1), minlength=weights.shape[1])
            yield pd.DataFrame({"topic": np.arange(len(n)), "n": n})

    return texts.mapInPandas(count, "topic int, n long").groupBy("topic").agg(F.sum("n").alias("n"))
