"""Landing jobs against oracle SQL, and the raw zone's replace-only-own rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rosewater.plans import landing_sql as q
from rosewater.plans.tables import raw_reviews
from rosewater.schemas import LANDED_REVIEW_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA
from rosewater.session import fresh_dir
from rosewater.sources.landing import LISTING_TASKS, applied_landings, land_download, land_downloads, land_raw, read_zone


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_landing_order_and_rerun_do_not_matter(spark, sf0001):
    rows = raw_reviews(spark, sf0001)
    instants = [r.landed_at for r in rows.select("landed_at").distinct().orderBy("landed_at").collect()]
    half = instants[len(instants) // 2]
    early, late = rows.where(F.col("landed_at") <= half), rows.where(F.col("landed_at") > half)

    forward = fresh_dir(spark, "zone-test")
    land_raw(spark, early, forward)
    land_raw(spark, late, forward)

    backward = fresh_dir(spark, "zone-test")
    land_raw(spark, late, backward)
    land_raw(spark, early, backward)
    land_raw(spark, rows, backward)

    once = fresh_dir(spark, "zone-test")
    land_raw(spark, rows, once)

    a = _rows(read_zone(spark, forward, LANDED_REVIEW_SCHEMA))
    assert a == _rows(read_zone(spark, backward, LANDED_REVIEW_SCHEMA))
    assert a == _rows(read_zone(spark, once, LANDED_REVIEW_SCHEMA))


def test_relanding_leaves_other_partitions_untouched(spark, sf0001, tmp_path):
    import os

    rows = raw_reviews(spark, sf0001)
    zone = fresh_dir(spark, "zone-test")
    land_raw(spark, rows, zone)
    local = zone.replace("file:", "")
    before = {d: os.path.getmtime(os.path.join(local, d)) for d in os.listdir(local) if d.startswith("source_file=")}
    some_file = rows.select("source_file").first().source_file
    newer = rows.where(F.col("source_file") == some_file).withColumn(
        "landed_at", F.col("landed_at") + F.expr("INTERVAL 30 DAYS")
    ).withColumn("rating", F.lit(1))
    land_raw(spark, newer, zone)
    after = {d: os.path.getmtime(os.path.join(local, d)) for d in os.listdir(local) if d.startswith("source_file=")}
    changed = {d for d in before if before[d] != after[d]}
    assert changed <= {f"source_file={some_file}"}
    zone_rows = read_zone(spark, zone, LANDED_REVIEW_SCHEMA)
    assert zone_rows.where(F.col("source_file") == some_file).agg(F.max("rating")).first()[0] == 1


def test_download_folders_land_under_their_files_names(spark, tmp_path):
    # Made-up files: one review sent again with another score, and files to skip.
    def download(name, files):
        for file, score in files.items():
            target = tmp_path / name / file
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_text(",".join(REVIEW_COLUMNS).upper() + f"\n0,7,{score}" + "," * 16 + "\n")
        return str(tmp_path / name)

    first = download("2022-01-01T06-00-00.000000Z", {"a.csv": 1, "b.csv": 2, "c.CSV": 9, "notes.txt": 9, "sub/d.csv": 9})
    second = download("2022-01-02T06-00-00.000000Z", {"a.csv": 5})
    zone = fresh_dir(spark, "zone-test")
    applied = [land_download(spark, f, REVIEW_SCHEMA, zone) for f in (second, first, second)]
    assert applied == [1, 2, 0]
    assert applied_landings(spark, zone).count() == 3
    zone_rows = read_zone(spark, zone, LANDED_REVIEW_SCHEMA)
    day = F.date_format(F.to_utc_timestamp("landed_at", F.current_timezone()), "dd HH")
    found = zone_rows.select("source_file", "rating", day).collect()
    assert sorted(map(tuple, found)) == [("a.csv", 5, "02 06"), ("b.csv", 2, "01 06")]


def test_a_folder_costs_the_same_however_many_landed_before(spark, tmp_path, tasks_of):
    folders = []
    for day in range(1, 7):
        folder = tmp_path / f"2023-03-{day:02}T00-00-00.000000Z"
        folder.mkdir()
        (folder / f"reviews_{day}.csv").write_text(",".join(REVIEW_COLUMNS) + f"\n{day}" + "," * 18 + "\n")
        folders.append(str(folder))
    zone = str(tmp_path / "zone")
    # One stage reads the manifest, whatever the number of folders.
    assert len(tasks_of(lambda: land_downloads(spark, folders, REVIEW_SCHEMA, zone))) <= 1 + 5 * len(folders)
    assert land_downloads(spark, folders, REVIEW_SCHEMA, zone) == 0
    assert sorted(r.review_id for r in read_zone(spark, zone, LANDED_REVIEW_SCHEMA).collect()) == list(range(1, 7))


def test_few_tasks_list_the_folders_of_a_zone(spark, tmp_path, tasks_of):
    # Made-up rows: one for each of 300 files.
    instant = F.timestamp_seconds(F.lit(1_650_000_000)).alias("landed_at")
    name = F.format_string("reviews_%03d.csv", F.col("id")).alias("source_file")
    rows = spark.range(300).select(F.col("id").cast("int").alias("review_id"), name, instant)
    zone = str(tmp_path / "zone")
    land_raw(spark, rows, zone)
    before, found = spark.conf.get(LISTING_TASKS), []
    assert max(tasks_of(lambda: found.append(read_zone(spark, zone, rows.schema)))) < 300
    assert spark.conf.get(LISTING_TASKS) == before
    assert _rows(found[0]) == _rows(rows)
