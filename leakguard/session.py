"""Session helpers: a configured SparkSession and shared scratch locations.

Intermediate results that must survive executor loss are written below the
shared folder named by ``spark.checkpoint.dir``. Only a session in local mode
without that setting makes a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "leakguard",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and the UI off.

    ``checkpoint_dir`` is only applied when the cluster has not set
    ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming de-duplication keeps every seen key: hold state in RocksDB
        # on local disk (checkpointed to the query's checkpoint location), not
        # on the executor heap.
        STATE_STORE_CONF: ROCKSDB,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only when none is set.

    A session in local mode runs every task on this machine, so its own disk
    is shared storage; there a fresh folder is made when nothing is set. On a
    cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or fallback
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="leakguard-checkpoints-")
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def preferred(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run what is inside with a setting, unless the session has one of its own."""
    if spark.conf.get(name, None):
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside hold their state in RocksDB, unless the session names a state store.

    Spark's default keeps all state on the executors' heap, which a growing table outgrows.
    """
    return preferred(spark, STATE_STORE_CONF, ROCKSDB)


def wide_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Actions inside run wide projections as many small methods.

    The JVM never compiles a method of over 8,000 bytes, and the one that Spark generates for a
    projection of dozens of columns is larger, so it would be interpreted for every row.
    """
    return preferred(spark, METHOD_LIMIT_CONF, "8000")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a result as Parquet in the shared checkpoint folder and read it back.

    Used where one result feeds several actions: the work before it runs once, a
    lost executor does not force a recomputation from the raw scan, and each
    action reads only the columns it uses.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
