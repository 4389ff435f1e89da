"""Burst alerts on planted bursts, with a restart in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rosewater.schemas import LANDED_REVIEW_SCHEMA
from rosewater.session import ensure_checkpoint_dir
from rosewater.streaming import bursts
from rosewater.streaming.landings import landing_stream, read_table_of_batches, run_to_end


def test_each_burst_gives_one_alert_also_after_a_restart(spark, tmp_path):
    # Made-up landings, one a day: a review a day, and two bursts of four days each.
    ensure_checkpoint_dir(spark)
    sizes = {day: 12 if 50 <= day < 54 or 95 <= day < 99 else 1 for day in range(105)}

    def land(days) -> None:
        for day in days:
            rows = spark.range(sizes[day]).select(
                F.lit("steady" if day % 2 else "burst").alias("product_id") if sizes[day] == 1 else F.lit("burst").alias("product_id"),
                F.lit(f"file{day}").alias("source_file"),
                F.timestamp_seconds(F.lit(1_640_995_200 + day * 86_400)).alias("landed_at"),
            )
            columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_REVIEW_SCHEMA]
            rows.select(*columns).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def run() -> list[tuple]:
        stream = landing_stream(spark, str(tmp_path / "in"), landings_per_batch=10)
        run_to_end(bursts.start_burst_alerts(stream, *[str(tmp_path / d) for d in ("out", "state", "chk")]))
        found = read_table_of_batches(spark, str(tmp_path / "out"), bursts.ALERTS)
        day = (F.unix_seconds("alerted_at") - 1_640_995_200) / 86_400
        return sorted(tuple(r) for r in found.select("product_id", day, "recent").collect())

    land(range(52))
    assert run() == [("burst", 50.0, 15)]
    assert run() == [("burst", 50.0, 15)]
    land(range(52, 105))
    assert run() == [("burst", 50.0, 15), ("burst", 95.0, 15)]
    assert len(os.listdir(tmp_path / "out")) > 2
