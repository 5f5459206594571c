"""Session settings and shared storage locations.

Every job in this package assumes UTC: dates parsed from ISO text, hour
buckets and "days since" features are all defined in UTC.  Jobs that write
intermediate tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Streaming state (request outcomes, review histograms) lives in RocksDB, so
# it spills to local disk instead of growing the executor heap.
ROCKSDB_STATE_STORE = ("org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rankscope") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE is on so that shuffle partitions are coalesced for small inputs and
    skewed join partitions are split at run time; streaming state is kept in
    RocksDB.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all date rules are UTC rules)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only when the session names none
    (a local test session) is a folder in the warehouse registered instead,
    which executors share with the driver too.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    base = shared_dir(spark)
    return f"{base}/rankscope/{name}/{uuid.uuid4().hex}"
