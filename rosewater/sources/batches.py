"""Tables kept up in batches, each of which counts wholly or not at all.

A load writes its rows to a new folder and then adds one line to the log. Only folders that
the log names are read, so a load that stops halfway leaves nothing behind that counts, and
its repetition starts from the same state. One load runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rosewater.session import new_name

LOG = "number long, batch string, whole boolean"


@dataclass(frozen=True)
class BatchTable:
    """Named parts (Parquet tables) under ``folder``, each the union of its batches."""

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """The batches that count, oldest first. A ``whole`` batch replaces those before it."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.folder}/log").orderBy("number").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise
        first = max((i for i, entry in enumerate(log) if entry.whole), default=0)
        return [entry.batch for entry in log[first:]]

    def read(self, part: str, schema: str, newest_only: bool = False) -> DataFrame:
        """The rows of a part, of its newest batch alone if asked for."""
        batches = self.batches()[-1 if newest_only else 0 :]
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{b}/{part}" for b in batches])

    def add(
        self,
        parts: dict[str, DataFrame],
        whole: bool = False,
        check: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Writes a batch and lets it count from then on. ``check`` gets the written parts
        before that; if it raises, the batch never counts."""
        batch = new_name("batch")
        for part, rows in parts.items():
            rows.write.parquet(f"{self.folder}/{batch}/{part}")
        if check:
            check({part: self.spark.read.schema(r.schema).parquet(f"{self.folder}/{batch}/{part}") for part, r in parts.items()})
        self._log(batch, whole)

    def _log(self, batch: str, whole: bool) -> None:
        log = self.spark.createDataFrame([(self._next_number(), batch, whole)], LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def _next_number(self) -> int:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.folder}/log").count()
        except AnalysisException:
            return 0
