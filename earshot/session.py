"""Session settings and the shared work folder.

Jobs that write (marts, exports, streams) put their output and checkpoints
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. The
library reads it from the session and never picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar semantics and adaptive execution
# (partition coalescing and skew-join splitting at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_settings(spark: SparkSession) -> SparkSession:
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse
    directory (shared storage on a cluster) is used and registered as the
    context's checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_earshot_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/earshot-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared folder and reads it back.

    Unlike ``DataFrame.checkpoint`` the result is columnar, so later readers
    prune columns and push filters into the scan; lineage stops at the files.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
