"""Even shards of a corpus by sampled splitters.

Rows are ordered by a key: the upper bits hash the text, so equal texts are neighbours,
and the lower bits hash the document's id, so a group of equal texts can be cut when it
is too large. A sample in which long documents are likelier to appear gives the
quantiles that cut the keys into ranges of similar size, far more ranges than shards. A
range that the sample shows to be overfull because of one text is subdivided by ids.

The ranges are measured exactly, which tells every row how many bytes lie before it, and
the shard follows from that position. A group of equal texts stays together unless it
exceeds a tenth of a shard, so shard sizes differ by little more than their largest
document. A NULL text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

ID_BITS = 20
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 40
WHOLE_GROUP = 0.1


@dataclass
class Totals:
    rows: int
    bytes: int


def splitters(keys: DataFrame, totals: Totals, ranges: int) -> np.ndarray:
    """At most ``ranges - 1`` keys that cut ``keys(key, size)`` into ranges of similar total
    size. The sample holds about ``SAMPLES_PER_RANGE`` keys for each range, whatever the
    number of rows; a row's chance grows with its size."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.col("size") * (wanted / max(totals.bytes, 1))
    drawn = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / (1 << 30) < chance
    sample = np.sort(np.array([r.key for r in keys.where(drawn).select("key").collect()], dtype=np.int64))
    if len(sample) == 0:
        return sample
    cuts = sample[np.linspace(0, len(sample), ranges, endpoint=False).astype(int)[1:]]
    texts = cuts >> ID_BITS
    overfull = np.isin(texts, texts[1:][texts[1:] == texts[:-1]])
    return np.unique(np.where(overfull, cuts, texts << ID_BITS))


def shard_by_size(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; ``slot`` counts the rows of a
    shard from 0 without gaps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    upper = F.shiftleft(F.shiftright(F.xxhash64(text), ID_BITS), ID_BITS)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (upper + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))).alias("key"),
    ).checkpoint()
    counted = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    totals = Totals(*counted)
    share = max(totals.bytes, 1) / shards
    cuts = splitters(rows, totals, max(shards * RANGES_PER_SHARD, totals.rows // ROWS_PER_RANGE))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32))

    ranged = rows.withColumn("range", range_of("key"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    offsets = offsets.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("range_start"))

    in_order = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    group = Window.partitionBy("range", "text_key")
    start = F.col("range_start") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        ranged.join(offsets, "range")
        .withColumns({"text_key": F.shiftright("key", ID_BITS), "start": start})
        .withColumns({"group_start": F.min("start").over(group), "group_size": F.sum("size").over(group)})
    )
    whole = F.col("group_size") <= WHOLE_GROUP * share
    middle = F.when(whole, F.col("group_start") + F.col("group_size") / 2).otherwise(F.col("start") + F.col("size") / 2)
    in_shard = Window.partitionBy("range", "shard").orderBy("start")
    numbered = (
        placed.withColumn("shard", F.least(F.floor(middle / share), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.row_number().over(in_shard))
        .select("doc_id", "size", "text_crc32", "range", "shard", "place")
        .checkpoint()
    )
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    slots = numbered.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    slots = slots.select("shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return numbered.join(slots, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place") - 1).alias("slot")
    )


def corpus_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Which training shard takes each document? Shards of nearly equal size, so that
    readers of different shards finish together."""
    placed = shard_by_size(read_table(spark, data_dir, "documents"), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
