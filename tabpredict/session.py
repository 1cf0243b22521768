"""Session helpers: building a session and finding a shared scratch folder.

Jobs that cut lineage or keep intermediate tables write them below the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so the data survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tabpredict",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with AQE on and the UI off; the checkpoint folder is set only when unset."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required)."""
    root = _configured_checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tabpredict/{name}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``scratch_path`` named in this run; its tables must not be needed any more."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def report_path(spark: SparkSession, name: str) -> str:
    """Where the rows of a report are kept, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tabpredict/reports/{name}"


def store_report(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Add a few ``rows`` to a report, with the time at which they were added as ``reported_at``."""
    rows.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(report_path(spark, name))
