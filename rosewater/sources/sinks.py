"""Writers: Parquet folders and catalog tables.

Writes are parallel by default: every task writes its own file. ``files=n`` compacts
the output to ``n`` files with a shuffle, which keeps the upstream scan and parsing
parallel instead of funnelling the whole job into ``n`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.sources.files import list_files, read_parquet


def write_parquet(
    df: DataFrame, path: str, *, files: int | None = None, compression: str = "snappy", by: list[str] | None = None
) -> None:
    """Replaces the folder ``path`` with ``df`` as Parquet, in sub-folders for each value of
    the columns ``by``.

    A plain folder overwrite is not atomic: readers that list the folder while the
    job runs may see it partly written.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").option("compression", compression).parquet(path, partitionBy=by)


def compact_parquet(spark: SparkSession, source: str, path: str, file_bytes: int = 256 << 20) -> None:
    """Writes the Parquet folder ``source`` to the folder ``path`` in files of about
    ``file_bytes``: a single one for a small table, and no task with more than that for a
    large one."""
    size = list_files(spark, source, "*.parquet").agg(F.sum("length")).first()[0] or 0
    write_parquet(read_parquet(spark, source), path, files=max(1, -(-size // file_bytes)))


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, location: str, database: str | None = None
) -> str:
    """Replaces every row of the catalog table ``name`` stored at ``location``.

    The location is always passed, so the load also works over a folder that the
    catalog does not know, as after a session restart. Returns the qualified name.
    """
    qualified = name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = f"`{database}`.`{name}`"
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", location)
        .saveAsTable(qualified)
    )
    return qualified


def point_tables(spark: SparkSession, folders: dict[str, str], database: str) -> None:
    """Points catalog tables to complete Parquet folders, all of them or none.

    Only the catalog changes: readers see a table's old folder until its new one is named,
    and no old folder is touched. If one table cannot be switched, those before it go back.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    undo: list[str] = []
    try:
        for name, folder in folders.items():
            table = f"`{database}`.`{name}`"
            if spark.catalog.tableExists(f"{database}.{name}"):
                about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
                undo.append(f"ALTER TABLE {table} SET LOCATION '{about.data_type}'")
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            else:
                undo.append(f"DROP TABLE IF EXISTS {table}")
                spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
    except Exception:
        for statement in reversed(undo):
            spark.sql(statement)
        raise
