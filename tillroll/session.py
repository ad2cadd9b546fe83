"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, ANSI arithmetic, adaptive
# execution with skew-join splitting and partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # An object with a repeated key is valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Lookups of up to this many keys are compared with the Bloom filters of Parquet files.
    "spark.sql.parquet.pushdown.inFilterThreshold": "500",
    # Per-record stream state (one entry per order id) can outgrow executor
    # memory; RocksDB keeps it on local disk with checkpointed snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings fixed when a session starts: skip capturing a Python call site for
# every column expression built (large plans build thousands of them).
STATIC_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **STATIC_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and recorded in the session; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A unique folder name under the shared folder for one run; writers create it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk of finished steps: Spark deletes their shuffle files when its driver collects garbage."""
    spark.sparkContext._jvm.System.gc()


class Intermediate:
    """A table of one run, written once to the shared folder.

    ``frame`` reads the copy, which cuts the lineage and survives the loss of
    executors. ``drop()`` deletes the copy as soon as no later step reads it;
    copies that were not dropped go when the session ends.
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = new_run_dir(self._spark, name)
        df.write.parquet(self._path)
        files, path = _file_system(self._spark, self._path)
        files.deleteOnExit(path)
        self.frame = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        files, path = _file_system(self._spark, self._path)
        files.delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For intermediate tables that several parts of a plan read. The copy is
    deleted when the session ends; use :class:`Intermediate` to delete it sooner.
    """
    return Intermediate(df, name).frame
