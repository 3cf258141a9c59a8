"""Session helpers: a tuned local session and the shared working folder.

Jobs that write (tables, ledgers, checkpoints) need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
we read it from the session and never invent a machine-local one there.
Only a local-mode session without that setting (a laptop or a test) gets a
fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tierhouse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins at run time (broadcasting sides that turn out small and
    splitting skewed partitions), streaming state lives in RocksDB (off the
    JVM heap, so per-key state can outgrow memory), and the session time zone
    is UTC so that timestamp arithmetic never depends on the host.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, the folder
    already registered for checkpoints is used, or else a fresh temporary one.
    On a cluster without the setting this raises, because a machine-local
    folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    value = conf.get(CHECKPOINT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by all executors")
    chosen = spark.sparkContext.getCheckpointDir()
    if chosen is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
        chosen = spark.sparkContext.getCheckpointDir()
    return chosen.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage: the work is done once, and a lost executor costs later
    reads nothing, since the files lie where every executor reaches them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
