"""The raw landing zone and the incremental clean load.

Review files land daily; a file may land again later with corrected rows and then
replaces its own earlier copy, never another file's. Both writers here partition by
``source_file`` and overwrite dynamically, so a write touches only the partitions of
the files it carries. Each keeps a small manifest of applied landings beside its
data, which makes reruns and restarts idempotent: a landing already applied, or
older than what a partition holds, is skipped.

Landings are known by the files that came, not by their rows: a file that lands again with
nothing but its header takes its old rows with it. Such a landing writes no partition, so
readers leave out rows that a later landing in the manifest has replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from rosewater.session import ensure_checkpoint_dir
from rosewater.sources.csv import read_csv
from rosewater.sources.files import list_files

#: How a download folder's name gives the instant its files landed.
DOWNLOAD_NAME = "yyyy-MM-dd'T'HH-mm-ss.SSSSSSX"
#: Up to so many landings are sent to all executors to pick out their rows.
BROADCAST_LANDINGS = 500_000
#: The setting for how many tasks list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

MANIFEST_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("landed_at", TimestampType())]
)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet folder ``path``, or no rows if it does not exist.

    A zone has a folder for each file. Spark lists up to 10,000 folders by a task each, which
    takes longer to start than to run; here each core gets one task with its share of them."""
    listing_tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    finally:
        spark.conf.set(LISTING_TASKS, listing_tasks)


def manifest_path(zone_dir: str) -> str:
    """The manifest folder kept beside a zone: ``<zone_dir>_manifest``."""
    return zone_dir.rstrip("/") + "_manifest"


def applied_landings(spark: SparkSession, zone_dir: str) -> DataFrame:
    """``(source_file, landed_at)`` of every landing applied to a zone so far."""
    return _read_or_empty(spark, manifest_path(zone_dir), MANIFEST_SCHEMA)


def _pending(spark: SparkSession, landings: DataFrame, zone_dir: str) -> DataFrame:
    """The rows of ``landings(source_file, landed_at)`` not yet applied to a zone."""
    return landings.join(applied_landings(spark, zone_dir), ["source_file", "landed_at"], "left_anti")


def _landings(rows: DataFrame) -> DataFrame:
    return rows.select("source_file", "landed_at").distinct()


def _apply(spark: SparkSession, rows: DataFrame, pending: DataFrame, zone_dir: str, transform=None) -> int:
    """Writes the rows of those ``pending`` landings that are the newest of their file,
    then records all of them. Returns the number of pending landings."""
    ensure_checkpoint_dir(spark)
    pending = pending.checkpoint()
    n, first = pending.agg(F.count(F.lit(1)), F.min(F.unix_micros("landed_at"))).first()
    if n == 0:
        return 0
    have = applied_landings(spark, zone_dir).groupBy("source_file").agg(F.max("landed_at").alias("applied_at"))
    newest = (
        pending.groupBy("source_file")
        .agg(F.max("landed_at").alias("landed_at"))
        .join(have, "source_file", "left")
        .where(F.col("applied_at").isNull() | (F.col("landed_at") > F.col("applied_at")))
        .select("source_file", "landed_at")
    )
    # The oldest pending instant is a constant, so the scan skips history before it.
    recent = rows.where(F.col("landed_at") >= F.timestamp_micros(F.lit(first)))
    newest = F.broadcast(newest) if n <= BROADCAST_LANDINGS else newest
    incoming = recent.join(newest, ["source_file", "landed_at"], "left_semi").select(*rows.columns)
    _write_partitions(transform(incoming) if transform else incoming, zone_dir)
    pending.write.mode("append").parquet(manifest_path(zone_dir))
    return n


def _write_partitions(df: DataFrame, zone_dir: str) -> None:
    """Overwrites the partitions of the files in ``df``. Rows of a file are brought together
    first, so it becomes one output file, or a few if it is large."""
    (
        df.hint("rebalance", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(zone_dir)
    )


def land_raw(spark: SparkSession, rows: DataFrame, zone_dir: str) -> int:
    """Lands review rows (any number of landings) in the raw zone, unchanged.

    For each file only its latest landing is kept; it replaces the file's partition
    when newer than what the zone holds, and other files' partitions are untouched.
    Landings applied before are skipped, so a rerun writes nothing, and landings in any
    order give the same zone. Returns the number of landings applied.
    """
    return _apply(spark, rows, _pending(spark, _landings(rows), zone_dir), zone_dir)


def land_downloads(spark: SparkSession, folders: list[str], schema: StructType, zone_dir: str) -> int:
    """Lands the CSV files of download folders (see :func:`read_download`) in the raw zone,
    one folder after the other, by the rules of :func:`land_raw`. What landed follows from
    the folders' listings, so files are parsed once, and only if they are new. A file without
    rows ends its old ones. Returns the number of landings applied.

    The manifest is read once and then kept up in memory, a name and an instant for each
    landing, so a folder costs the same however many landed before it."""
    instant = F.unix_micros("landed_at").alias("at")
    applied = {(r.source_file, r.at) for r in applied_landings(spark, zone_dir).select("source_file", instant).collect()}
    newest: dict[str, int] = {}
    for name, at in applied:
        newest[name] = max(at, newest.get(name, at))
    n = 0
    for folder in folders:
        landed_at = F.to_timestamp(F.lit(folder.rstrip("/").rsplit("/", 1)[-1]), DOWNLOAD_NAME).alias("landed_at")
        files = list_files(spark, folder, "*.csv").select(F.col("file_name").alias("source_file"), landed_at)
        found = [(r.source_file, r.at) for r in files.select("source_file", instant).collect()]
        pending = [landing for landing in found if landing not in applied]
        if not pending:
            continue
        fresh = [name for name, at in pending if name not in newest or at > newest[name]]
        if fresh:
            rows = read_download(spark, folder, schema)
            if len(fresh) < len(found):
                rows = rows.where(F.col("source_file").isin(fresh))
            _write_partitions(rows, zone_dir)
        if len(pending) < len(found):
            files = files.where(F.col("source_file").isin([name for name, _ in pending]))
        files.coalesce(1).write.mode("append").parquet(manifest_path(zone_dir))
        applied.update(pending)
        newest.update({name: max(at, newest.get(name, at)) for name, at in pending})
        n += len(pending)
    return n


def land_download(spark: SparkSession, folder: str, schema: StructType, zone_dir: str) -> int:
    """:func:`land_downloads` for a single folder."""
    return land_downloads(spark, [folder], schema, zone_dir)


def read_download(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of the headed CSV files lying directly in a download folder, ready to land:
    ``schema``'s columns bound by position, ``source_file`` from the file's name and
    ``landed_at`` from the folder's, which follows ``DOWNLOAD_NAME``. Other files and
    sub-folders are skipped, as are names that Spark hides (a leading ``_`` or ``.``)."""
    rows = read_csv(spark, folder, schema, multiline=True, path_glob_filter="*.csv")
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return rows.select(
        *schema.fieldNames(),
        F.col("_metadata.file_name").alias("source_file"),
        F.to_timestamp(F.lit(name), DOWNLOAD_NAME).alias("landed_at"),
    )


def read_zone(spark: SparkSession, zone_dir: str, schema: StructType) -> DataFrame:
    """A zone written by :func:`land_raw` or :func:`load_incremental`, in ``schema``'s
    column order; ``source_file`` comes from the partition folders."""
    newest = applied_landings(spark, zone_dir).groupBy("source_file").agg(F.max("landed_at").alias("newest"))
    rows = _read_or_empty(spark, zone_dir, schema).join(newest, "source_file", "left")
    return rows.where(F.col("newest").isNull() | (F.col("landed_at") >= F.col("newest"))).select(*schema.fieldNames())


def load_incremental(
    spark: SparkSession,
    rows: DataFrame,
    table_dir: str,
    transform,
    max_landings: int | None = None,
    landings: DataFrame | None = None,
) -> int:
    """Applies landings not yet loaded into a clean table, oldest first.

    ``rows`` are landed review rows of any number of landings; ``transform`` cleans
    them. ``landings(source_file, landed_at)`` lists what landed, such as the landings
    applied to the raw zone; by default they are taken from the rows. With
    ``max_landings``, at most that many of the oldest unloaded landings are applied, as
    a run stopped early would. The manifest is appended only after the table write succeeds, so a run that stops in between re-applies the same
    landings on restart, which rewrites the same partitions with the same rows.
    Returns the number of landings applied.
    """
    pending = _pending(spark, _landings(rows) if landings is None else landings, table_dir)
    if max_landings is not None:
        pending = pending.orderBy("landed_at", "source_file").limit(max_landings)
    return _apply(spark, rows, pending, table_dir, transform)
