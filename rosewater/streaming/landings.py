"""Structured Streaming jobs over review landings as they arrive.

The source is a folder receiving one Parquet file per landing instant (every file
of a day lands at once), read oldest first. A micro-batch may carry several
landings (``landings_per_batch``); every rule that depends on arrival order is
applied per landing inside the batch, so results are the same as with one batch per
landing while the per-batch overhead is paid once for many landings. Every job
keeps its progress in a checkpoint folder, so a restart resumes after the last
committed batch.

Sinks are written per batch into ``batch_id=<n>`` folders with overwrite, so a batch
that Spark re-runs after a failure replaces its own earlier output instead of
doubling it; the tables read back the latest state from those folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from rosewater.functions.expressions import parse_timestamp, strict_date, utc_midnight
from rosewater.schemas import LANDED_REVIEW_SCHEMA

# Rows whose event time is more than this many days before the latest event time
# of earlier batches are late.
LATE_DAYS = 3


def landing_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType = LANDED_REVIEW_SCHEMA,
    landings_per_batch: int = 32,
) -> DataFrame:
    """The landing folder as a stream, oldest landing file first, at most
    ``landings_per_batch`` landing files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", landings_per_batch).parquet(source_dir)


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def start_daily_product_counts(
    stream: DataFrame, counts_dir: str, late_dir: str, state_dir: str, checkpoint: str
) -> StreamingQuery:
    """Counts reviews per product and submission day, dropping rows that arrive
    more than three days behind the stream, and keeps the dropped rows for audit.

    The event time is midnight UTC of a strict ``yyyy-MM-dd`` submission date; rows
    without one are not counted. A batch's watermark is the greatest event time of
    all earlier landings minus three days, and a row before it is late. Spark's own
    watermark only promises to keep rows within the delay and may still aggregate
    later ones, so the rule is applied here: each batch reads the greatest event
    time of earlier batches from a small state folder (one row per batch), extends
    it landing by landing over the batch's own landings (a running maximum over at
    most ``landings_per_batch`` rows, broadcast back) and writes its late rows to
    ``late_dir``.

    A day closes when the watermark of the next batch lies after it, as no row can
    join it any more. Its counts are then written to ``counts_dir``, once. The counts of
    open days are carried from batch to batch in ``state_dir``, a snapshot for each.
    A re-run batch starts from the snapshot before it and rewrites the same rows.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = (
            batch.withColumn("event_date", strict_date("submission_time"))
            .withColumn("event_time", parse_timestamp("submission_time"))
            .where(F.col("event_time").isNotNull())
        )
        mark = _read_batches(spark, f"{state_dir}/marks/batch_id={batch_id - 1}", MARK_SCHEMA)
        previous = mark.agg(F.max("max_event")).scalar()
        before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = events.groupBy("landed_at").agg(F.max("event_time").alias("m")).select(
            "landed_at",
            (F.greatest(F.max("m").over(before), previous) - F.expr(f"INTERVAL {LATE_DAYS} DAYS")).alias(
                "watermark"
            ),
        )
        marked = (
            events.join(F.broadcast(marks), "landed_at")
            .withColumn("late", F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False)))
            .checkpoint(eager=True)
        )
        counts = (
            marked.where(~F.col("late"))
            .groupBy("product_id", F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reviews"))
        )
        carried = _read_batches(spark, f"{state_dir}/open/batch_id={batch_id - 1}", COUNTS_SCHEMA)
        counts = _add_counts(counts.unionByName(carried)).checkpoint()
        reached = marked.select(F.col("event_time").alias("max_event")).unionByName(mark)
        reached = reached.agg(F.max("max_event").alias("max_event")).checkpoint()
        next_watermark = reached.select(F.col("max_event") - F.expr(f"INTERVAL {LATE_DAYS} DAYS")).scalar()
        closed = F.coalesce(utc_midnight("day") < next_watermark, F.lit(False))
        _write_batch(counts.where(closed), counts_dir, batch_id)
        _write_batch(counts.where(~closed), f"{state_dir}/open", batch_id)
        late = marked.where(F.col("late")).select(
            "source_file", "landed_at", "review_id", "product_id", "event_date", "watermark"
        )
        _write_batch(late, late_dir, batch_id)
        _write_batch(reached, f"{state_dir}/marks", batch_id)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


COUNTS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "product_id", "type": "string", "nullable": True, "metadata": {}},
            {"name": "day", "type": "date", "nullable": True, "metadata": {}},
            {"name": "n_reviews", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


MARK_SCHEMA = StructType([StructField("max_event", TimestampType())])


def _add_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("product_id", "day").agg(F.sum("n_reviews").cast("long").alias("n_reviews"))


def read_daily_counts(spark: SparkSession, counts_dir: str, state_dir: str) -> DataFrame:
    """Counts per (product, day): the closed days and, as far as they have come, the days
    still open after the last batch."""
    closed = _read_batches(spark, counts_dir, COUNTS_SCHEMA).select(*COUNTS_SCHEMA.fieldNames())
    marks = _read_batches(spark, f"{state_dir}/marks", StructType([*MARK_SCHEMA.fields, StructField("batch_id", LongType())]))
    last = marks.agg(F.max("batch_id")).first()[0]
    if last is None:
        return closed
    return closed.unionByName(_read_batches(spark, f"{state_dir}/open/batch_id={last}", COUNTS_SCHEMA))


LATE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "source_file", "type": "string", "nullable": True, "metadata": {}},
            {"name": "landed_at", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "review_id", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "product_id", "type": "string", "nullable": True, "metadata": {}},
            {"name": "event_date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "watermark", "type": "timestamp", "nullable": True, "metadata": {}},
        ],
    }
)


def content_key(columns: list[str]) -> F.Column:
    """A 256-bit digest of a row's values in ``columns``, NULLs included."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def start_review_dedup(
    stream: DataFrame, out_dir: str, state_dir: str, checkpoint: str, memory_days: int = 2
) -> StreamingQuery:
    """Emits each review row unless a copy (equal in every column but ``landed_at``)
    was emitted in the same landing or at most ``memory_days`` days earlier.

    Emitted rows append to ``out_dir``. Remembered copies are a snapshot of (digest,
    last emission) for each batch, which carries forward only emissions recent enough
    to matter to later landings. Within a batch, each content digest's landing instants (at most one per
    landing the batch carries) are walked in order with ``aggregate``: an instant
    emits when no earlier emission of that content is within ``memory_days``. The joins are
    merge joins, as a broadcast would send the digests of each batch through the driver.
    """
    spark = stream.sparkSession
    columns = [c for c in LANDED_REVIEW_SCHEMA.fieldNames() if c != "landed_at"]
    state_schema = StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": "key", "type": "string", "nullable": True, "metadata": {}},
                {"name": "emitted_at", "type": "timestamp", "nullable": True, "metadata": {}},
            ],
        }
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("key", content_key(columns))
        per_landing = keyed.dropDuplicates(["key", "landed_at"])
        remembered = _read_batches(spark, f"{state_dir}/batch_id={batch_id - 1}", state_schema)
        last = remembered.withColumnRenamed("emitted_at", "last")
        memory = F.expr(f"INTERVAL {memory_days} DAYS")
        initial = F.struct(F.col("last").alias("last"), F.array().cast("array<timestamp>").alias("emitted"))

        def step(acc, t):
            fresh = acc["last"].isNull() | (t > acc["last"] + memory)
            return F.when(
                fresh, F.struct(t.alias("last"), F.array_append(acc["emitted"], t).alias("emitted"))
            ).otherwise(acc)

        times = per_landing.groupBy("key").agg(F.sort_array(F.collect_list("landed_at")).alias("times"))
        chosen = times.join(last.hint("merge"), "key", "left").select(
            "key", F.explode(F.aggregate("times", initial, step)["emitted"]).alias("landed_at")
        )
        emitted = per_landing.join(chosen.hint("merge"), ["key", "landed_at"], "left_semi").checkpoint(eager=True)
        _write_batch(emitted.drop("key"), out_dir, batch_id)
        known = emitted.select("key", F.col("landed_at").alias("emitted_at")).unionByName(remembered)
        known = known.groupBy("key").agg(F.max("emitted_at").alias("emitted_at"))
        latest = batch.agg(F.max("landed_at")).scalar()
        _write_batch(known.where(F.col("emitted_at") >= latest - memory), state_dir, batch_id)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def start_running_product_rating(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keeps review count and mean score per product updated after every batch."""
    running = stream.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_rated"),
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch", F.lit(batch_id)), out_dir, batch_id)

    return (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


RATING_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "product_id", "type": "string", "nullable": True, "metadata": {}},
            {"name": "n_reviews", "type": "long", "nullable": True, "metadata": {}},
            {"name": "n_rated", "type": "long", "nullable": True, "metadata": {}},
            {"name": "rating_sum", "type": "long", "nullable": True, "metadata": {}},
            {"name": "batch", "type": "integer", "nullable": True, "metadata": {}},
        ],
    }
)


def read_running_rating(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running figures per product."""
    updates = _read_batches(spark, out_dir, RATING_SCHEMA)
    latest = updates.groupBy("product_id").agg(
        F.max_by(F.struct("n_reviews", "n_rated", "rating_sum"), "batch").alias("v")
    )
    return latest.select(
        "product_id",
        F.col("v.n_reviews").alias("n_reviews"),
        F.col("v.n_rated").alias("n_rated"),
        F.try_divide(F.col("v.rating_sum").cast("double"), F.col("v.n_rated").cast("double")).alias("avg_rating"),
    )


def start_landing_monitor(stream: DataFrame, products: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Appends one volume and quality report row per arriving landing.

    ``products`` is a fixed catalogue lookup; the unknown-product check joins each
    batch with its distinct ids, and the planner picks broadcast or shuffle by the
    lookup's measured size.
    """
    ids = products.select(F.col("product_id").alias("known_id")).distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(ids, F.col("product_id") == F.col("known_id"), "left")
        report = checked.groupBy("source_file", "landed_at").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(strict_date("submission_time").isNull()).alias("n_undated"),
            F.count_if(F.col("known_id").isNull()).alias("n_unknown_product"),
            F.count_if(F.col("author_id").isNull()).alias("n_null_author"),
            (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("n_exact_repeats"),
        )
        _write_batch(report, out_dir, batch_id)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


MONITOR_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "source_file", "type": "string", "nullable": True, "metadata": {}},
            {"name": "landed_at", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "n_rows", "type": "long", "nullable": True, "metadata": {}},
            {"name": "n_undated", "type": "long", "nullable": True, "metadata": {}},
            {"name": "n_unknown_product", "type": "long", "nullable": True, "metadata": {}},
            {"name": "n_null_author", "type": "long", "nullable": True, "metadata": {}},
            {"name": "n_exact_repeats", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to process everything and stop."""
    _run(query)


def read_table_of_batches(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All rows appended by a per-batch sink (without the ``batch_id`` folder column)."""
    return _read_batches(spark, out_dir, schema).select(*schema.fieldNames())
