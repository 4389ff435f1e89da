"""Runs the whole daily flow, from downloaded archives to the warehouse tables.

Run it from the folder that holds the package:
``PYTHONPATH=. spark-submit rosewater/daily.py DOWNLOAD_DIR STORAGE_DIR DATABASE``.
A run that fails ends with an error and leaves the tables as they were.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rosewater.plans.daily_flow import archive_to_warehouse


def main(arguments: list[str] | None = None) -> None:
    """Runs the flow once and prints what each table got."""
    parser = argparse.ArgumentParser(description="Publish downloaded archives as the tables product and review.")
    parser.add_argument("download_dir", help="folder of the zip archives")
    parser.add_argument("storage_dir", help="shared folder for the raw files and the clean tables of every run")
    parser.add_argument("database", help="database of the tables product and review")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("rosewater daily flow").getOrCreate()
    archive_to_warehouse(spark, **vars(options)).show()


if __name__ == "__main__":
    main()
