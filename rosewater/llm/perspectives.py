"""Dialogues rendered once from the view of each participant.

A dialogue between several speakers teaches a model to speak as any of them: for every
participant it is rendered with that speaker as the assistant and all others as named
users, and only the assistant's words count in training. System turns stay system turns
in every view and have no view of their own.

A dialogue is gathered once, not once for each speaker, and in parts of
``turns_per_part`` turns, so that a row stays bounded however long a dialogue runs. A part
that starts without a system turn opens with the latest one before it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
VIEWS = "conv_id long, part long, speaker string, text string, mask array<struct<start: int, end: int>>"
MASK = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def render(turns: list[dict], speaker: str | None) -> tuple[str, list[dict]]:
    """The dialogue as ``speaker`` sees it, and the spans (in code points) to train on: the
    speaker's words with their end mark. Marks inside a text are broken up, so that no
    text can open a turn of its own."""
    out, mask, at = [], [], 0
    for turn in turns:
        role, words = turn["role"], (turn["text"] or "").replace("<|", "< |")
        own = role is not None and role == speaker
        if own:
            head = f"{OPEN}assistant\n"
        elif role == "system":
            head = f"{OPEN}system\n"
        else:
            head = f"{OPEN}user" + (f" name={role}\n" if role is not None else "\n")
        said = words + CLOSE
        if own:
            mask.append({"start": at + len(head), "end": at + len(head) + len(said)})
        out += [head, said]
        at += len(head) + len(said)
    return "".join(out), mask


def _speakers(roles: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(roles, lambda r: r.isNotNull() & (r != "system"))))


def _long_dialogues(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """``conv_id, part, speakers, turns`` of dialogues that need several parts.

    The turns are sorted over all partitions, so a dialogue may span many of them. A turn's
    position is its place in the partition plus the dialogue's turns in earlier ones.
    """
    order = ["conv_id", "said", "copy"]
    rows = rows.withColumn("copy", F.monotonically_increasing_id())  # spreads repeated rows
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "said").checkpoint()
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("piece", F.shiftright("at", 33))
    pieces = rows.groupBy("conv_id", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    until = Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select("conv_id", "piece", (F.sum("n").over(until) - F.col("n") - F.col("first")).alias("shift"))
    part = F.floor((F.col("at") + F.col("shift")) / turns_per_part).cast("long")
    rows = rows.join(pieces, ["conv_id", "piece"]).select("conv_id", part.alias("part"), "at", "said")

    role = F.col("said.role")
    speakers = rows.groupBy("conv_id").agg(_speakers(F.collect_set(role)).alias("speakers"))
    system = F.max_by(F.when(role == "system", F.col("said")), F.when(role == "system", F.col("at")))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    openings = rows.groupBy("conv_id", "part").agg(system.alias("system"))
    openings = openings.select("conv_id", "part", F.last("system", ignorenulls=True).over(before).alias("opening"))
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    bare = F.col("opening").isNotNull() & ~F.col("turns")[0]["role"].eqNullSafe(F.lit("system"))
    turns = F.when(bare, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns"))
    return parts.join(openings, ["conv_id", "part"]).join(speakers, "conv_id").select("conv_id", "part", "speakers", turns.alias("turns"))


def rotate(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """``conv_id, part, speaker, text, mask`` for every participant of every dialogue in
    ``turns(conv_id, turn, role, text)``. The parts of a view follow each other by number.

    A turn without a role is an unnamed user's. A dialogue without any participant has one
    view with speaker NULL and nothing to train on. Turns sharing a number are ordered by
    role and text; rows without a ``conv_id`` are dialogues of one turn each.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("said"))
    named = rows.where(F.col("conv_id").isNotNull())
    sizes = named.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    long = sizes.where(F.col("n") > turns_per_part).select("conv_id").checkpoint()
    short = named.join(long, "conv_id", "left_anti").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    alone = rows.where(F.col("conv_id").isNull()).select("conv_id", F.array("said").alias("turns"))
    dialogues = short.unionByName(alone).select(
        "conv_id", F.lit(0).cast("long").alias("part"), _speakers(F.col("turns.role")).alias("speakers"), "turns"
    )
    if not long.isEmpty():
        dialogues = dialogues.unionByName(_long_dialogues(named.join(long, "conv_id", "left_semi"), turns_per_part))

    def views(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                conv_id, part, speakers, turns = (c[i].as_py() for c in batch.columns)
                seen = [(s, *render(turns, s)) for s in speakers or [None]]
                columns = [
                    pa.array([conv_id] * len(seen), pa.int64()),
                    pa.array([part] * len(seen), pa.int64()),
                    pa.array([s for s, _, _ in seen], pa.string()),
                    pa.array([t for _, t, _ in seen], pa.string()),
                    pa.array([m for _, _, m in seen], MASK),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "speaker", "text", "mask"])

    return dialogues.mapInArrow(views, VIEWS)


def dialogue_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's view."""
    return rotate(read_table(spark, data_dir, "conversations"))
