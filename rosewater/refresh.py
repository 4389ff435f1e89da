"""Refreshes the clean folders and warehouse tables from the raw CSV files.

Run it from the folder that holds the package:
``PYTHONPATH=. spark-submit rosewater/refresh.py CATALOGUE_CSV REVIEW_DIR OUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rosewater.plans.warehouse import full_refresh


def main(arguments: list[str] | None = None) -> None:
    """Runs one refresh and prints how many rows and columns each table got."""
    parser = argparse.ArgumentParser(description="Refresh the clean catalogue and reviews from raw CSV files.")
    parser.add_argument("catalogue_csv", help="the catalogue's CSV file")
    parser.add_argument("review_dir", help="folder of the review files, reviews*.csv")
    parser.add_argument("out_dir", help="folder for the clean Parquet files and the warehouse tables")
    parser.add_argument("--database", help="database of the tables product and review")
    parser.add_argument("--files", type=int, help="number of Parquet files for each table (default: by size)")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("rosewater refresh").getOrCreate()
    full_refresh(spark, **vars(options)).show()


if __name__ == "__main__":
    main()
