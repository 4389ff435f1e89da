"""Threshold-scaled sketches of documents.

A document's sketch keeps every hash of its five-word shingles that lies in the lowest
``1 / SCALE`` of all hash values. Long documents keep more hashes than short ones, so two
sketches of very unequal documents still estimate how much of one lies in the other, and
the sketch of a union is the union of the sketches. A text whose hashes all lie higher
keeps its lowest one, so that only texts without words have an empty sketch.

Everything is a DataFrame expression. Documents are read in the order of their ids to
compare each with its successor: ids are cut into stretches of ``STRETCH`` values, which
bounds a window's group whatever the number of documents, and the last document of a
stretch looks up the first one of the next stretch that has any.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SCALE = 4
STRETCH_BITS = 8
LAST_ID = 2**63 - 1
#: Up to so many first ids are sent to all executors, else the texts are shuffled to them.
BROADCAST_ROWS = 1_000_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: Column) -> Column:
    """The sorted, distinct hashes kept of a text (NULL counts as empty). A text of fewer
    than five words is one shingle; one without words has an empty sketch."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return _let(words, lambda w: _let(_shingle_hashes(w), _kept))


def _shingle_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _low(hashes: Column) -> Column:
    """The hashes in the part of all values that every sketch keeps."""
    return F.filter(hashes, lambda h: h < -(2**63) + 2**64 // SCALE)


def _kept(hashes: Column) -> Column:
    low = _low(hashes)
    lowest = F.array_compact(F.array(F.array_min(hashes)))
    return F.array_sort(F.array_distinct(_let(low, lambda kept: F.when(F.size(kept) > 0, kept).otherwise(lowest))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two sketches, from 0 to 1. Two
    empty sketches are alike."""
    shared = F.size(F.array_intersect(a, b))
    joint = F.size(a) + F.size(b) - shared
    return F.when(joint == 0, F.lit(1.0)).otherwise(shared / joint)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles behind ``part`` that ``whole`` has too; 1 for a text
    without words. NULL if ``part`` is so short that its sketch holds only the hash kept for
    want of a low one: a longer text has dropped that hash, whether or not it has the words."""

    def share(low: Column) -> Column:
        return F.size(F.array_intersect(low, whole)) / F.nullif(F.size(low), F.lit(0))

    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(_let(_low(part), share))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two documents taken together."""
    return _let(F.array_union(a, b), _kept)


def _next_stretches(stretches: DataFrame) -> DataFrame:
    """For ``(stretch, first_id)`` rows, ``(stretch, next_id)``: the first id of the next
    stretch that has documents, the lowest id of all after the last one. Stretches are
    ordered in groups, and only the groups' first rows are ordered in one task."""
    rows = stretches.withColumn("area", F.shiftright("stretch", 16))
    areas = rows.groupBy("area").agg(F.min("first_id").alias("first_id"))
    after = Window.orderBy("area")
    wrapped = areas.select(
        "area",
        F.coalesce(F.lead("first_id").over(after), F.first("first_id").over(after)).alias("next_area_id"),
    )
    inside = F.lead("first_id").over(Window.partitionBy("area").orderBy("stretch"))
    return (
        rows.withColumn("inside", inside)
        .join(wrapped, "area")
        .select("stretch", F.coalesce("inside", "next_area_id").alias("next_id"))
    )


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, sketch, next_text, next_sketch`` in ascending order of ids, the last
    document being followed by the first. Rows without an id come last; rows sharing an
    id are ordered by their text. NULL texts are empty."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "place", F.coalesce("doc_id", F.lit(LAST_ID))
    )
    stretch = F.shiftright("place", STRETCH_BITS).alias("stretch")
    places = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"))
    ensure_checkpoint_dir(docs.sparkSession)
    firsts = places.groupBy(stretch).agg(F.min("place").alias("first_id")).checkpoint()
    first_places = firsts.select(F.col("first_id").alias("place"))
    if firsts.count() <= BROADCAST_ROWS:
        first_places = F.broadcast(first_places)
    heads = rows.join(first_places, "place", "left_semi")
    heads = heads.groupBy("place").agg(F.min("text").alias("text"))
    following = (
        _next_stretches(firsts)
        .join(heads, F.col("next_id") == F.col("place"))
        .select("stretch", F.struct("text", sketch(F.col("text")).alias("sketch")).alias("head"))
    )
    order = Window.partitionBy("stretch").orderBy("place", "text")
    led = (
        rows.withColumn("stretch", stretch)
        .withColumn("sketch", sketch(F.col("text")))
        .withColumns({"lead_text": F.lead("text").over(order), "lead_sketch": F.lead("sketch").over(order)})
    )
    return led.join(following, "stretch").select(
        "doc_id",
        "text",
        "sketch",
        F.coalesce("lead_text", "head.text").alias("next_text"),
        F.coalesce("lead_sketch", "head.sketch").alias("next_sketch"),
    )


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well do sketches tell an edited text from an unrelated one? Every document is
    compared with a copy whose last quarter comes from the next document, and with the
    next document itself."""
    docs = with_next(read_table(spark, data_dir, "documents"))
    n_chars = F.length("text")
    replaced = F.floor(n_chars / 4).cast("int")
    kept = F.substring("text", F.lit(1), n_chars - replaced)
    edited = docs.withColumns(
        {"n_chars": n_chars.cast("long"), "edited": F.concat(kept, F.substring("next_text", F.lit(1), replaced))}
    )
    sketches = edited.withColumn("edited_sketch", sketch(F.col("edited")))
    return sketches.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join(F.col("sketch").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_sketch").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
