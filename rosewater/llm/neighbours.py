"""Nearest neighbours by a block matrix join.

Vectors are packed into blocks and quantised to one byte per component. A block of
queries meets a block of candidates as one matrix product of the bytes, which gives every
inner product within a known error: what quantisation took from a vector is known
exactly, and so is how much it can change a product. Only pairs that can still be among
the nearest are computed again from the original vectors in double precision, so the
result is exact. A heap for each query keeps the best, first across the tiles of a task,
then across tasks. A task keeps the heaps of the first ``HELD_BLOCKS`` query blocks that it
meets; those of other blocks are handed on after each tile.

Every query block visits every candidate block: a stated set of queries against all
vectors. Of equal vectors in a block only the first ``k + 1`` ids can be among the
nearest, since ties go to smaller ids, so copies do not add to the work.
"""

from __future__ import annotations

import heapq
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
HELD_BLOCKS = 32
BLOCK = "dims int, block int, ids binary, vectors binary, codes binary, bounds binary"
FOUND = "query_id long, vec_id long, score double"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed bytes for each row and three columns of bounds: the byte's step, the length of
    the quantised vector and the length of what quantisation took away."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    near = codes * step[:, None]
    return codes, np.stack([step, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)])


def _pack(rows: pd.DataFrame, copies: int | None) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    vectors, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["vec_id"].to_numpy(np.int64)
    if copies is not None:
        same = pd.Series([v.tobytes() for v in vectors])
        first = (same.groupby(same).cumcount() < copies).to_numpy()
        vectors, ids = vectors[first], ids[first]
    codes, bounds = quantise(vectors)
    packed = [a.tobytes() for a in (ids, vectors, codes, bounds)]
    return pd.DataFrame([[len(vectors[0]), rows["block"].iloc[0], *packed]], columns=[c.split()[0] for c in BLOCK.split(", ")])


def _unpack(dims: int, ids: bytes, vectors: bytes, codes: bytes, bounds: bytes) -> tuple[np.ndarray, ...]:
    # Products of bytes are whole numbers, exact in 32-bit floats up to 1,040 dimensions.
    exact = np.float32 if dims <= 1040 else np.float64
    return (
        np.frombuffer(ids, np.int64),
        np.frombuffer(vectors, np.float64).reshape(-1, dims),
        np.frombuffer(codes, np.int8).reshape(-1, dims).astype(exact),
        np.frombuffer(bounds, np.float64).reshape(3, -1),
    )


def match_tile(queries: tuple, candidates: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of query and candidate and the exact score of every pair of a tile that can
    be among the query's ``k`` nearest."""
    ids, vectors, codes, (step, length, lost) = queries
    other_ids, others, other_codes, (other_step, other_length, other_lost) = candidates
    product = (codes @ other_codes.T) * (step[:, None] * other_step[None, :])
    error = length[:, None] * other_lost[None, :] + lost[:, None] * (other_length + other_lost)[None, :]
    error = error * (1 + 1e-9) + 1e-9 * (length[:, None] * other_length[None, :])
    product[ids[:, None] == other_ids[None, :]] = -np.inf
    if product.shape[1] > k:
        least = np.partition(product - error, -k, axis=1)[:, -k]
        near = product + error >= least[:, None]
    else:
        near = np.isfinite(product)
    at, other_at = np.nonzero(near & np.isfinite(product))
    scores = [
        (vectors[at[i : i + 65536]] * others[other_at[i : i + 65536]]).sum(axis=1) for i in range(0, len(at), 65536)
    ]
    return at, other_at, np.concatenate(scores) if scores else np.zeros(0)


def nearest(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors(vec_id, embedding)`` that
    ``is_query`` selects, the ``k`` other vectors with the largest inner product.

    Ties go to the smaller ``vec_id``. Vectors that are NULL, all zero or hold NULL or
    non-finite components take no part, nor do rows without a ``vec_id``. Rows repeating a
    ``vec_id`` count once (the greatest of differing vectors). Only vectors of the same
    length meet.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~unusable & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.max(vector).alias("vector"))
    rows = rows.withColumn("dims", F.size("vector")).checkpoint()

    def blocks(of: DataFrame, size: int, copies: int | None) -> tuple[DataFrame, int]:
        n = max(1, -(-of.count() // size))
        dealt = of.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return dealt.groupBy("dims", "block").applyInPandas(lambda rows: _pack(rows, copies), BLOCK), n

    candidates, n_blocks = blocks(rows, BLOCK_ROWS, k + 1)
    queries, _ = blocks(rows.where(is_query), QUERY_ROWS, None)
    visits = queries.select(
        "dims",
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.struct("block", "ids", "vectors", "codes", "bounds").alias("query"),
    )
    tiles = visits.join(candidates, ["dims", "block"])

    def emit(heaps: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
        rows = [(q, i, -s) for q, heap in heaps.items() for s, i in heap]
        columns = zip(*rows) if rows else ([], [], [])
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))]
        return pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])

    def best(batches):
        held: dict[tuple[int, int], dict[int, list[tuple[float, int]]]] = {}
        for tile in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            dims, query = tile["dims"], tile["query"]
            mine = _unpack(dims, *[query[c] for c in ("ids", "vectors", "codes", "bounds")])
            theirs = _unpack(dims, *[tile[c] for c in ("ids", "vectors", "codes", "bounds")])
            at, other_at, scores = match_tile(mine, theirs, k)
            ends = np.searchsorted(at, np.arange(len(mine[0]) + 1))
            found = (-scores).tolist(), theirs[0][other_at].tolist()
            heaps = held.pop((dims, query["block"]), {})  # goes back below, unless there is no room
            for i, query_id in enumerate(mine[0].tolist()):
                new = zip(*[f[ends[i] : ends[i + 1]] for f in found])
                heaps[query_id] = heapq.nsmallest(k, chain(heaps.get(query_id, ()), new))
            if len(held) < HELD_BLOCKS:
                held[dims, query["block"]] = heaps
            else:
                yield emit(heaps)
        yield from map(emit, held.values())

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = tiles.mapInArrow(best, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors lie nearest to every twentieth vector?"""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
