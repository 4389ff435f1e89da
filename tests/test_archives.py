"""Archives read by member, and the daily flow that publishes them."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rosewater import daily
from rosewater.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS

SCHEMA = StructType([StructField("n", IntegerType()), StructField("word", StringType())])


def _download(folder, products: int, reviews: int) -> str:
    """Made-up archives with that many catalogue rows and review files of two rows."""
    folder.mkdir()
    with zipfile.ZipFile(folder / "catalogue.zip", "w") as z:
        z.writestr("readme.txt", "x")
        if products:
            rows = [f"P{i}" + "," * (len(PRODUCT_COLUMNS) - 1) for i in range(products)]
            z.writestr("product_info.csv", "\n".join([",".join(PRODUCT_COLUMNS), *rows]))
    with zipfile.ZipFile(folder / "reviews.zip", "w") as z:
        for i in range(reviews):
            row = f"0,{i},5" + "," * 13 + "P1,,,"
            z.writestr(f"export/reviews_{i}.csv", "\n".join([",".join(REVIEW_COLUMNS), row, row]))
    return str(folder)


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    storage, database = str(tmp_path / "storage"), "daily_flow_test"

    def tables():
        found = [spark.table(f"{database}.{t}") for t in ("product", "review")]
        return [(t.count(), len(t.columns)) for t in found]

    first = _download(tmp_path / "first", 3, 2)
    daily.main([first, storage, database])
    assert tables() == [(3, 24), (4, 19)]
    daily.main([first, storage, database])
    assert tables() == [(3, 24), (4, 19)]
    for name, products, reviews in (("no-reviews", 9, 0), ("no-catalogue", 0, 9)):
        with pytest.raises(FileNotFoundError):
            daily.main([_download(tmp_path / name, products, reviews), storage, database])
    assert tables() == [(3, 24), (4, 19)]
    daily.main([_download(tmp_path / "next", 5, 4), storage, database])
    assert tables() == [(5, 24), (8, 19)]
    # The files landed as they came, in a folder for each run.
    landed = sorted(p.read_bytes() for p in (tmp_path / "storage").glob("run-*/raw/reviews_1.csv"))
    assert landed == [zipfile.ZipFile(tmp_path / "first/reviews.zip").read("export/reviews_1.csv")] * 3
