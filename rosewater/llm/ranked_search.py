"""Ranked lexical search with range-maximum tables over posting lists.

For each item (a benchmark question, say) the documents that share its rarest and most
repeated terms are found, with exact scores in whole numbers. Documents are counted once,
for the terms that items ask for; then tasks gather them into blocks of about
``BLOCK_POSTINGS`` postings. A block holds a posting list for each term, in the order of the
documents, with what the term adds to each document's score (its impact), and a sparse
table that gives the greatest impact of any stretch of a list at once.

An item searches a block best first. For an interval of documents the greatest impacts of
its terms add up to a bound that no document in it exceeds. The interval with the highest
bound is split at the document of the greatest single impact, whose score is computed, and
both sides are bounded anew. The search ends when no bound reaches the lowest of the best
scores so far, so most documents are never scored. A task carries an item's best documents
from block to block, and the tasks' lists are ranked together at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import fresh_dir

BLOCK_POSTINGS = 1_000_000
#: Intervals of an item that are split at once.
WIDTH = 256
#: Items are searched in groups whose texts have at most about so many bytes together.
GROUP_BYTES = 16_000_000
NO_ID = 2**63 - 1
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"

#: Letters and digits as lower case, bytes beyond ASCII as they are, anything else a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII,
    with only A-Z lower-cased. NULL has none."""
    return (text or "").encode().translate(_LETTERS).split()


class Block:
    """Posting lists of some documents. ``key`` is a posting's term and document in one
    number, ascending; ``peak[j][i]`` is the position of the greatest of the ``2**j`` impacts
    from position ``i`` on, the first one if several are equal."""

    def __init__(self, doc_ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int):
        self.doc_ids = doc_ids
        key = term * len(doc_ids) + doc
        order = np.argsort(key, kind="stable")
        self.key, self.doc, self.impact = key[order], doc[order], impact[order]
        self.start = np.searchsorted(self.key, np.arange(n_terms + 1) * len(doc_ids))
        longest = int(np.diff(self.start).max(initial=1))
        self.peak = np.zeros((max(longest.bit_length(), 1), len(key)), dtype=np.int32)
        self.peak[0] = np.arange(len(key))
        for j in range(1, len(self.peak)):
            half = 1 << (j - 1)
            left, right = self.peak[j - 1, : len(key) - half], self.peak[j - 1, half:]
            self.peak[j, : len(left)] = np.where(self.impact[left] >= self.impact[right], left, right)

    def greatest(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and impact of the greatest posting in each range; impact 0 if empty."""
        filled = end > first
        level = np.frexp(np.where(filled, end - first, 1))[1] - 1
        left = self.peak[level, np.where(filled, first, 0)]
        right = self.peak[level, np.where(filled, end - (1 << level), 0)]
        at = np.where(self.impact[left] >= self.impact[right], left, right)
        return at, np.where(filled, self.impact[at], 0)

    def search(self, terms: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and document ids, the highest first) with the documents of this
        block that belong among the ``k`` best for ``terms``. Ties go to smaller ids."""
        scores, ids = best
        base = terms * len(self.doc_ids)
        first, end = self.start[terms][None, :], self.start[terms + 1][None, :]
        at, most = self.greatest(first, end)
        while True:
            bound = most.sum(axis=1)
            open_ = bound >= (max(scores[-1], 1) if len(scores) == k else 1)
            first, end, at, most, bound = (x[open_] for x in (first, end, at, most, bound))
            if len(bound) == 0:
                return scores, ids
            split = np.argpartition(-bound, min(WIDTH, len(bound)) - 1)[:WIDTH]
            doc = self.doc[at[split, most[split].argmax(axis=1)]]
            wanted = base[None, :] + doc[:, None]
            middle = np.clip(np.searchsorted(self.key, wanted), first[split], end[split])
            posting = np.minimum(middle, len(self.key) - 1)
            has = (middle < end[split]) & (self.key[posting] == wanted)
            scores = np.concatenate([scores, np.where(has, self.impact[posting], 0).sum(axis=1)])
            ids = np.concatenate([ids, self.doc_ids[doc]])
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]
            sides = np.concatenate([first[split], middle + has]), np.concatenate([middle, end[split]])
            found = (*sides, *self.greatest(*sides))
            rest = np.ones(len(bound), dtype=bool)
            rest[split] = False
            first, end, at, most = (np.concatenate([x[rest], y]) for x, y in zip((first, end, at, most), found))


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (all terms of the document), and the ``terms`` in ``numbers`` that it has
    with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                sizes.append(len(found))
                asked = [(known[t], c) for t, c in Counter(found).items() if t in known]
                terms.append([t for t, _ in asked])
                counts.append([c for _, c in asked])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, F.col("text").cast("string")).mapInArrow(count, POSTINGS)


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_all: int) -> Iterator[Block]:
    """The documents of a task in blocks. ``n_docs`` and ``n_all`` are the number of documents
    with terms and of all their terms."""
    held: list[pa.RecordBatch] = []

    def block() -> Block:
        table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
        ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        lists, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        doc = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
        term, times = np.asarray(lists.flatten()).astype(np.int64), np.asarray(counts.flatten()).astype(np.int64)
        length = 50 + 50 * n * n_docs // n_all
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        return Block(ids, term, doc, impact, len(weights))

    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= BLOCK_POSTINGS:
            yield block()
            held.clear()
            size = 0
    if size:
        yield block()


def _search_group(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of each task for each of ``items``."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for terms in items for t in terms}))}
    folder = fresh_dir(spark, "postings")
    _count_terms(docs, numbers).write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], dtype=np.int64)
    shared = spark.sparkContext.broadcast(([np.array([numbers[t] for t in terms]) for terms in items], weights))

    def search(batches):
        wanted, weights = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(wanted)
        for block in _blocks(batches, weights, n_docs, n_all):
            best = [block.search(terms, k, found) if len(terms) else found for terms, found in zip(wanted, best)]
        for item, (scores, ids) in enumerate(best):
            columns = [pa.array(np.full(len(ids), item, dtype=np.int32)), pa.array(ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, FOUND)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item of ``items(item_id, text)`` the ``k``
    documents of ``docs(doc_id, text)`` with the highest scores above 0.

    A term that ``df`` of ``N`` documents have weighs ``w = floor(1000 ln((2N + 2) / (2df +
    1)))``; a document that has it ``tf`` times gains ``w * (10**9 tf // (1000 tf + 20 m))``,
    where ``m`` is 50 plus 50 times the document's length over the mean length. Equal scores
    are ranked by ascending ``doc_id``, rows without one last. Rows sharing an ``item_id`` are
    one item with the terms of all; items without terms, or whose terms no document has,
    give no rows.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, found = max(1, -(-size // GROUP_BYTES)), None
    for group in range(groups):
        texts: dict[int | None, set[bytes]] = {}
        of_group = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        for row in of_group.select("item_id", "text").toLocalIterator():
            texts.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        ids = docs.sparkSession.createDataFrame(list(enumerate(texts)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _search_group(docs, [sorted(terms) for terms in texts.values()], k).join(ids, "item")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents come closest to each benchmark item? The first places show where the
    corpus may hold the benchmark itself."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return best_documents(docs, items)
