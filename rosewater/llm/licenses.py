"""License notices in documents, found by diagonal voting.

A notice is a short list of words. Every place in a text where three words in a row (two for
notices of two words) equal words of a notice is a vote for a diagonal: the place where the
notice would begin if it stood there whole. An unchanged notice gives all its votes to one
diagonal; one with a word added or left out splits them between neighbouring diagonals,
which are merged. A place counts when its votes cover as many of the notice's words as the
notice asks for.

Everything is a DataFrame expression. The notices are configuration and are sent to every
executor; the words of a text meet them there, and votes are summed before anything is
shuffled, so that a text moves no more than a row and its places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.llm.url_trust import LOWER, UPPER
from rosewater.plans.tables import read_table

#: Everything in lower-cased ASCII that is neither a letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
#: A diagonal's votes are the bits of one 64-bit integer.
MOST_WORDS = 60


@dataclass(frozen=True)
class Notice:
    """``label`` for places with at least ``share`` of the words of ``text``, of which up to
    ``gap`` in a row may be missing or new. ``base`` marks phrases that are counted."""

    label: str
    text: str
    share: float = 0.75
    gap: int = 2
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def gram_words(self) -> int:
        return min(GRAM_WORDS, len(self.words))


#: Phrases that must stand word for word.
PHRASES = (
    Notice("cc-by", "cc by", share=1.0, gap=0, base=True),
    Notice("gpl", "general public license", share=1.0, gap=0, base=True),
    Notice("reserved", "all rights reserved", share=1.0, gap=0, base=True),
)

#: The usual wording of common licenses, as lower-case words.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", share=1.0, gap=0),
    Notice("cc-by-sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-sa", "creative commons attribution sharealike", share=1.0, gap=0),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("mit", "released under the mit license", share=0.8),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _grams(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """``gram, first, second, third, notice, at``: the word grams of all notices."""
    rows = []
    for number, notice in enumerate(notices):
        if not 2 <= len(notice.words) <= MOST_WORDS:
            raise ValueError(f"a notice has 2 to {MOST_WORDS} words: {notice.text}")
        for at in range(len(notice.words) - notice.gram_words + 1):
            first, second, third = (*notice.words[at : at + notice.gram_words], None)[:3]
            rows.append(
                F.struct(
                    F.lit(first).alias("first"),
                    F.lit(second).alias("second"),
                    F.lit(third).cast("string").alias("third"),
                    F.lit(number).alias("notice"),
                    F.lit(at).alias("at"),
                )
            )
    grams = spark.range(1).select(F.inline(F.array(*rows)))
    return grams.withColumn("gram", F.xxhash64("first", "second"))


def _votes(docs: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """``row, doc_id, n_words, notice, start, votes`` for each diagonal with votes, and a row
    without a notice for every document. Bit ``i`` of ``votes`` is the gram at word ``i``."""
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    places = words.select("*", F.posexplode_outer("words").alias("place", "word"))
    places = places.withColumns({f"next_{i}": F.get("words", F.col("place") + i) for i in (1, 2)})
    same = (
        (F.xxhash64("word", "next_1") == F.col("gram"))
        & (F.col("word") == F.col("first"))
        & (F.col("next_1") == F.col("second"))
        & (F.col("third").isNull() | (F.col("next_2") == F.col("third")))
    )
    met = places.join(F.broadcast(_grams(docs.sparkSession, notices)), same, "left")
    keys = ["row", "doc_id", F.size("words").alias("n_words"), "notice", (F.col("place") - F.col("at")).alias("start")]
    return met.groupBy(*keys).agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every
    row of ``docs(doc_id, text)``.

    ``n_base`` counts the places of ``base`` notices, ``first_word`` and ``last_word`` are the
    smallest and largest word (from 0) at which one begins, NULL without any. ``labels`` are
    those of all notices found, distinct, sorted and joined by commas; ``score`` is the
    greatest share of a notice's words found in one place, 0 without any. NULL and empty
    texts have no words. Repeated rows are judged one by one.
    """

    def of_notice(values: list) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), F.col("notice"))

    in_order = Window.partitionBy("row", "notice").orderBy("start")
    is_near = F.col("start") - F.lag("start").over(in_order) <= of_notice([n.gap for n in notices])
    apart = _votes(docs, notices).withColumn("apart", F.when(is_near, 0).otherwise(1))
    merged = (
        apart.withColumn("run", F.sum("apart").over(in_order))
        .groupBy("row", "doc_id", "n_words", "notice", "run")
        .agg(F.min("start").alias("start"), F.bit_or("votes").alias("votes"))
    )
    # A gram covers its own word and the next one or two.
    covered = F.col("votes").bitwiseOR(F.shiftleft("votes", 1))
    covered = covered.bitwiseOR(F.when(of_notice([n.gram_words for n in notices]) > 2, F.shiftleft("votes", 2)).otherwise(F.lit(0)))
    share = F.bit_count(covered) / of_notice([len(n.words) for n in notices])
    found = merged.withColumn("share", share).withColumn("share", F.when(F.col("share") >= of_notice([n.share for n in notices]), F.col("share")))
    found = found.withColumns(
        {
            "label": F.when(F.col("share").isNotNull(), of_notice([n.label for n in notices])),
            "base_start": F.when(F.col("share").isNotNull() & of_notice([n.base for n in notices]), F.col("start")),
        }
    )

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count("base_start").alias("n_base"),
        F.min("base_start").cast("long").alias("first_word"),
        F.max("base_start").cast("long").alias("last_word"),
        joined(F.when(F.col("base_start").isNotNull(), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents carry a license notice, and which one?"""
    return find_notices(read_table(spark, data_dir, "documents"))
