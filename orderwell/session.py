"""Spark session settings and the shared scratch location used to cut lineage.

Jobs in this package never pick a machine-local folder on their own. Intermediate
tables that must be materialized (global ranks, reused warehouse layers) are written
below the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

#: Settings every job relies on: ANSI casts, UTC session clock, adaptive execution, and
#: a disk-backed state store for the streaming daily GMV, whose per-order state grows
#: with the number of orders ever seen (the default store keeps it on the JVM heap).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "orderwell",
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session for development runs and tests.

    ``checkpoint_dir`` is applied only when the session does not already name one.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one materialized intermediate.

    A cluster must name ``spark.checkpoint.dir``. Where Spark runs in one process, the
    session's warehouse directory is used without it.
    """
    alone = spark.sparkContext.master.split("[")[0] == "local"
    root = checkpoint_root(spark, required=not alone) or (workspace_root(spark) + "/_scratch")
    return f"{root.rstrip('/')}/orderwell/{label}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, label: str) -> str:
    """A fresh folder for an intermediate that nothing needs once the application ends."""
    if spark.sparkContext not in _TEMPORARY:
        _TEMPORARY[spark.sparkContext] = _deleted_on_exit(spark, scratch_path(spark, "run"))
    return f"{_TEMPORARY[spark.sparkContext]}/{label}-{uuid.uuid4().hex}"


#: The folder of each application that this process has run.
_TEMPORARY: dict[SparkContext, str] = {}


def _deleted_on_exit(spark: SparkSession, path: str) -> str:
    """Make a new folder that the file system deletes when Spark's driver ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def workspace_root(spark: SparkSession) -> str:
    """Default home for published tables: a folder inside the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/orderwell"
