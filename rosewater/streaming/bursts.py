"""Alerts for products that suddenly receive far more reviews than usual.

The stream remembers how many reviews each product got with each landing of the last five
weeks, when it got its first one and when it was busy. A batch may carry several landings;
each is judged by what had landed by then. Alerts are written with the batch that causes
them, and a batch that is run again after a stop starts from the same memory and rewrites
the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rosewater.functions.expressions import MICROS_PER_DAY as DAY
from rosewater.streaming.landings import _read_batches, _write_batch

def _schema(**kinds: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in kinds.items()])


ALERTS = _schema(product_id=StringType(), alerted_at=TimestampType(), recent=LongType(), usual=DoubleType())
#: ``at`` counts microseconds; ``busy`` is 0 or 1.
COUNTS = _schema(product_id=StringType(), at=LongType(), n=LongType(), busy=IntegerType())
FILES = _schema(source_file=StringType(), landed_at=TimestampType())
RECENT, USUAL = 7 * DAY, 35 * DAY


def judge(known: DataFrame, new: DataFrame, least: int = 10) -> DataFrame:
    """``known`` and ``new`` counts with ``recent`` and ``usual`` reviews, ``busy`` and, for new
    ones, ``alert``. A product is busy if its reviews of the last week are at least ``least``
    and more than twice its usual week, and its first one is five weeks old. It raises an
    alert unless it was busy less than a week before."""
    in_time = Window.partitionBy("product_id").orderBy("at")
    week, before = in_time.rangeBetween(-RECENT + 1, 0), in_time.rangeBetween(-USUAL + 1, -RECENT)
    counts = known.withColumn("is_new", F.lit(False)).unionByName(new.select("product_id", "at", "n", F.lit(0).alias("busy"), F.lit(True).alias("is_new")))
    measured = counts.withColumns(
        {
            "recent": F.sum("n").over(week),
            "usual": F.coalesce(F.sum("n").over(before), F.lit(0)) / 4,
            "first": F.min("at").over(Window.partitionBy("product_id")),
        }
    )
    busy = (F.col("recent") >= least) & (F.col("recent") > 2 * F.col("usual")) & (F.col("at") - F.col("first") >= USUAL)
    judged = measured.withColumn("busy", F.when(F.col("is_new"), busy.cast("int")).otherwise(F.col("busy")))
    earlier = F.coalesce(F.max("busy").over(in_time.rangeBetween(-RECENT + 1, -1)), F.lit(0))
    return judged.withColumn("alert", F.col("is_new") & (F.col("busy") == 1) & (earlier == 0))


def start_burst_alerts(stream: DataFrame, alerts_dir: str, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Writes an alert for each burst in a stream of review landings, oldest first. Only a
    file's first landing counts, so files sent again raise nothing."""
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        files = _read_batches(spark, f"{state_dir}/files/batch_id={batch_id - 1}", FILES)
        files = files.unionByName(batch.select("source_file", "landed_at").distinct())
        files = files.groupBy("source_file").agg(F.min("landed_at").alias("landed_at")).checkpoint()
        rows = batch.join(files, ["source_file", "landed_at"], "left_semi")
        new = rows.groupBy("product_id", F.unix_micros("landed_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
        known = _read_batches(spark, f"{state_dir}/counts/batch_id={batch_id - 1}", COUNTS)
        judged = judge(known, new).checkpoint()
        alerts = judged.where("alert").select("product_id", F.timestamp_micros("at").alias("alerted_at"), "recent", "usual")
        _write_batch(alerts, alerts_dir, batch_id)
        newest = judged.agg(F.max("at")).first()[0] or 0
        # A product's first landing is kept for good, the others while they count.
        kept = judged.where((F.col("at") > newest - USUAL) | (F.col("at") == F.col("first")))
        _write_batch(kept.select(*COUNTS.fieldNames()), f"{state_dir}/counts", batch_id)
        _write_batch(files, f"{state_dir}/files", batch_id)

    return (
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
