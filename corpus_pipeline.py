"""From raw documents to the token ids of a training corpus.

Each stage takes the documents that the one before it kept, as written to Parquet in the
shared folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.llm import byte_bpe, jaccard_join, mixing, quality
from rosewater.plans.tables import read_table
from rosewater.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.scorer(quality.train(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= quality.KEEP_FROM)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles overlap by 80 percent or more."""
    rows = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    linked = jaccard_join.similar_sets(rows.select(F.col("row_key").alias("id"), "text"))
    kept = linked.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("row_key")).distinct()
    return rows.join(kept, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken = mixing.mix(docs).where(F.col("copies") > 0)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, and the digest of the text that these decode to, which
    equals the document's own if it survived."""
    vocabulary = byte_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary, decoded="text")
    digest = F.sha2(F.col("text").cast("binary"), 256)
    return coded.withColumns({"n_tokens": F.size("ids"), "decoded_sha256": digest}).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
