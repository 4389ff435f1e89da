"""Join of documents whose word shingles overlap, by signature trees.

A document is the set of its five-word shingles. Sets that could be alike are brought
together first: a set draws ``BANDS`` keys from its smallest hashes, and sets sharing a
key belong to one family. Two sets at the least similarity of 0.8 miss each other with a
probability of four in a billion; no family is cut or capped.

Within a group of sets a signature tree finds the links. Its leaves are sets, each with a
bitmap of its shingles; a node above holds the OR of its children's bitmaps and the range
of their sizes. Two nodes are compared at a time, from the root down: bits that both
have, and the shingles that may share a bit, bound the overlap of any two sets below
them, and pairs of nodes that cannot reach the least similarity are left. What remains is
checked exactly, unless both sets are in one component already.

A family too large for a group is dealt over several groups in a few ways at once, which
joins copies without comparing all of them. Afterwards only those groups meet whose
sets are not in one component yet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.llm.components import connected_components
from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

WORDS = 5
BANDS, BAND_ROWS = 64, 6
BITS = 4096
FANOUT = 8
GROUP_SETS = 256
DEALS = 3
BROADCAST_ROWS = 2_000_000
SETS = "id long, n_shingles long, set_id long, keys array<bigint>"
LINKS = "a long, b long"

_ODD = np.random.default_rng(5).integers(1, 2**63, size=WORDS + 1, dtype=np.uint64) | np.uint64(1)
_HASHES = np.random.default_rng(7).integers(1, 2**31, size=(2, BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[WORDS]
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's shingles. Words are separated by ASCII
    white space and A-Z are lower-cased; fewer than five words make one shingle."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(len(words) - WORDS + 1, min(len(words), 1))
    total = np.full(n, min(len(words), WORDS), dtype=np.uint64)
    for i in range(min(len(words), WORDS)):
        total += hashes[i : i + n] * _ODD[i]
    return np.unique(_mix(total))


def band_keys(found: np.ndarray) -> np.ndarray:
    """``BANDS`` keys of a set, each from the minima of ``BAND_ROWS`` hash functions."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_ROWS, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(short), 8192):
        least = np.minimum(least, (short[None, i : i + 8192] * _HASHES[0] + _HASHES[1]).min(axis=1))
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mix(key * _ODD[i % WORDS] + rows[:, i])
    return key.view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, set_id, keys`` for ``docs(id, text)``; equal sets share a ``set_id``,
    which is NULL for an empty set."""

    def describe(batches):
        for batch in batches:
            sizes, set_ids, keys = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                empty = len(found) == 0
                set_ids.append(None if empty else xxhash.xxh64_intdigest(found.tobytes()) - 2**63)
                keys.append(None if empty else band_keys(found))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64())]
            columns.append(pa.array(keys, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_id", "keys"])

    return docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(describe, SETS)


class SignatureTree:
    """Levels of nodes over sets, the sets themselves first. A node has a bitmap, its
    smallest and largest set, and ``spare``, the most shingles of one set that share a bit
    with another of that set."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITS), dtype=bool)
        for i, found in enumerate(sets):
            bits[i, (found % np.uint64(BITS)).astype(np.int64)] = True
        sizes = np.array([len(s) for s in sets])
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [(bitmap, sizes, sizes, sizes - bits.sum(axis=1))]
        while len(bitmap) > 1:
            bitmap, least, most, spare = self.levels[-1]
            starts = np.arange(0, len(bitmap), FANOUT)
            up = (np.bitwise_or.reduceat(bitmap, starts), np.minimum.reduceat(least, starts))
            bitmap = up[0]
            self.levels.append((*up, np.maximum.reduceat(most, starts), np.maximum.reduceat(spare, starts)))

    def close_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions ``i < j`` of all sets that may reach the similarity ``percent``."""
        i = j = np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            keep = self._may_meet(depth, i, j, percent)
            i, j = i[keep], j[keep]
            if depth:
                child = np.arange(FANOUT)
                i = (i[:, None, None] * FANOUT + child[None, :, None] + 0 * child[None, None, :]).ravel()
                j = (j[:, None, None] * FANOUT + 0 * child[None, :, None] + child[None, None, :]).ravel()
                inside = (j < len(self.levels[depth - 1][0])) & (i <= j)
                i, j = i[inside], j[inside]
        return i[i < j], j[i < j]

    def _may_meet(self, depth: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        bitmap, least, most, spare = self.levels[depth]
        larger = np.maximum(least[i], least[j])
        keep = 100 * np.minimum(most[i], most[j]) >= percent * larger
        for start in range(0, len(i), 16384):
            part = slice(start, start + 16384)
            both = np.bitwise_count(bitmap[i[part]] & bitmap[j[part]]).sum(axis=1, dtype=np.int64)
            overlap = both + np.minimum(spare[i[part]], spare[j[part]])
            keep[part] &= 100 * overlap >= percent * larger[part]
        return keep


def link_sets(sets: list[np.ndarray], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that link the sets into components; ``known`` numbers the
    components they are in already."""
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    first: dict[int, int] = {}
    for x, component in enumerate(known.tolist()):
        parent[x] = first.setdefault(component, x)
    links = []
    for i, j in zip(*[p.tolist() for p in SignatureTree(sets).close_pairs(percent)]):
        a, b = root(i), root(j)
        if a != b:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                parent[b] = a
                links.append((i, j))
    return links


def _join_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links within each group of ``members(group, set_id, component, shingles)``."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        # Sets of similar size and smallest hash become neighbours in the tree.
        order = sorted(range(len(sets)), key=lambda x: (sets[x][0], len(sets[x])))
        ids = rows["set_id"].to_numpy()[order]
        links = link_sets([sets[x] for x in order], rows["component"].to_numpy()[order], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return members.groupBy("group").applyInPandas(join, LINKS).checkpoint()


def _families(sets: DataFrame) -> DataFrame:
    """``set_id, family`` for all sets that share a key with a different set. Each is tied to
    the smallest set of the key, so a key of any size gives one edge for each of its sets."""
    keyed = sets.where(F.col("set_id").isNotNull()).select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last"))
    shared = shared.where(F.col("b") < F.col("last")).select("key", "b")
    edges = keyed.join(shared, "key").select(F.col("set_id").alias("a"), "b")
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("root").alias("family"))


def _join_large(members: DataFrame, percent: int) -> DataFrame:
    """Links within families larger than a group, ``members(family, size, set_id, shingles)``."""
    deal = F.pmod(F.xxhash64("set_id", "deal"), F.ceil(F.col("size") / GROUP_SETS))
    dealt = members.withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS))))
    dealt = dealt.withColumns({"component": F.col("set_id"), "group": F.xxhash64("family", "deal", deal)})
    links = _join_groups(dealt, percent)
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    found = members.join(roots, "set_id", "left").withColumn("component", F.coalesce("root", "set_id"))
    # A component that fills a group has groups of its own; the others share theirs.
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    own = F.col("n") >= GROUP_SETS
    part = F.pmod(F.xxhash64("set_id"), F.ceil(F.when(own, F.col("n")).otherwise(F.col("size")) / GROUP_SETS))
    whole = F.when(own, F.col("component"))
    placed = found.join(sizes, "component").withColumns({"whole": whole, "place": F.xxhash64(whole, part)})
    placed = placed.select("family", "set_id", "component", "shingles", "whole", "place").checkpoint()
    places = placed.select("family", "whole", "place").distinct()
    x, y = places.alias("x"), places.alias("y")
    apart = ~F.coalesce(F.col("x.whole") == F.col("y.whole"), F.lit(False))
    pairs = x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.place") <= F.col("y.place")) & apart)
    pairs = pairs.select(
        F.xxhash64("x.family", "x.place", "y.place").alias("group"),
        F.col("x.family").alias("family"),
        F.explode(F.array_distinct(F.array("x.place", "y.place"))).alias("place"),
    )
    return links.unionByName(_join_groups(placed.join(pairs, ["family", "place"]), percent))


def similar_sets(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs(id, text)``.

    Documents link when their shingle sets share at least ``percent`` of their union;
    ``component_id`` is the smallest id that links lead to. Equal texts always link. Texts
    without words are empty sets and link with nothing. ``percent`` below 80 would need
    more bands.
    """
    if percent < 80:
        raise ValueError("the bands find all links from 80 percent on only")
    ensure_checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs).checkpoint()
    families = _families(sets)
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    families = families.join(sizes, "family").checkpoint()
    n_sets = families.count()

    # One document stands for each set; its text is read again, for families only.
    chosen = sets.select("id", "set_id").join(families, "set_id").groupBy("set_id", "family", "size")
    chosen = chosen.agg(F.min("id").alias("id")).where(F.col("id").isNotNull())
    chosen = F.broadcast(chosen) if n_sets <= BROADCAST_ROWS else chosen

    @F.pandas_udf("binary")
    def shingles_of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t).tobytes())

    members = docs.select("id", "text").join(chosen, "id").select("set_id", "family", "size", shingles_of("text").alias("shingles"))
    members = members.checkpoint()

    small = members.where(F.col("size") <= GROUP_SETS).withColumns(
        {
            "component": F.col("set_id"),
            "group": F.pmod(F.xxhash64("family"), F.lit(max(1, n_sets // GROUP_SETS))),
        }
    )
    links = _join_groups(small, percent)
    large = members.where(F.col("size") > GROUP_SETS)
    if not large.isEmpty():
        links = links.unionByName(_join_large(large, percent))

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    rooted = sets.select("id", "n_shingles", "set_id").join(roots, "set_id", "left")
    rooted = rooted.select("id", "n_shingles", F.coalesce("root", "set_id").alias("root")).checkpoint()
    first = rooted.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("id").alias("first_id"))
    return rooted.join(first, "root", "left").select(
        "id", "n_shingles", F.coalesce("first_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_sets(docs).withColumnRenamed("id", "doc_id")
