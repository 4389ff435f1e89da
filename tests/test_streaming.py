"""Streams over landings that stop and start again. The landings are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosewater.session import ensure_checkpoint_dir, fresh_dir
from rosewater.streaming import landings as s


def _land(spark, folder: str, landed: str, days: list[str]) -> None:
    rows = spark.createDataFrame([("p", d, i) for i, d in enumerate(days)], "product_id string, submission_time string, review_id int")
    rows = rows.withColumns({"landed_at": F.lit(landed).cast("timestamp"), "source_file": F.lit("reviews.csv")})
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_a_day_is_emitted_once_when_it_closes(spark):
    ensure_checkpoint_dir(spark)
    root = fresh_dir(spark, "stream-test")

    def run():
        stream = s.landing_stream(spark, f"{root}/in", landings_per_batch=1)
        s.run_to_end(s.start_daily_product_counts(stream, f"{root}/out", f"{root}/late", f"{root}/state", f"{root}/chk"))
        emitted = spark.read.parquet(f"{root}/out").select("day", "n_reviews").collect()
        counts = s.read_daily_counts(spark, f"{root}/out", f"{root}/state").select("day", "n_reviews").collect()
        return sorted(map(tuple, emitted)), sorted(map(tuple, counts))

    first, second, sixth = (dt.date(2023, 1, d) for d in (1, 2, 6))
    _land(spark, f"{root}/in", "2023-01-02", ["2023-01-01", "2023-01-01", "2023-01-02"])
    assert run() == ([], [(first, 2), (second, 1)])
    _land(spark, f"{root}/in", "2023-01-07", ["2023-01-06", "2023-01-01", "no date"])
    closed = [(first, 3), (second, 1)]
    assert run() == (closed, [*closed, (sixth, 1)])
    _land(spark, f"{root}/in", "2023-01-08", ["2023-01-06", "2023-01-02"])
    assert run() == (closed, [*closed, (sixth, 2)])
    assert spark.read.parquet(f"{root}/late").count() == 1
