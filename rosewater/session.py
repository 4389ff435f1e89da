"""Session helpers: where a job may write its own intermediate and output folders.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``;
every run takes a new sub-folder, so no job ever deletes what another wrote.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the session's RDD
    checkpoint directory, else a ``_rosewater`` folder in the SQL warehouse.

    All three are settings of the cluster, which names shared storage for them;
    executors cannot share a machine-local folder, so none is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = f"{warehouse.rstrip('/')}/_rosewater"
    return root.rstrip("/")


def new_name(purpose: str) -> str:
    """A folder name that no other run uses and that sorts by time."""
    return f"{purpose}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of a job, under :func:`shared_root`."""
    return f"{shared_root(spark)}/rosewater/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure ``DataFrame.checkpoint`` has a directory, the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/rosewater/rdd-checkpoints")
    return sc.getCheckpointDir()
