"""Session settings and lineage helpers.

The library never decides where durable scratch data lives: `materialize`
checkpoints into the folder the cluster names in `spark.checkpoint.dir`
(shared storage, so a lost executor costs no recomputation).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", app: str = "segdrivers", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans shuffles at run time (coalescing small partitions and
    splitting skewed join partitions); the UI server stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is the one the session names in `spark.checkpoint.dir`. Only a local
    session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and (sc.master or "").split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="segdrivers-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the shared checkpoint folder and go on from there.

    Used before steps that must see one fixed physical partitioning. A lost executor costs nothing, as the rows are read again from the folder.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and return that table.

    Later steps then read only the columns they need and, with `partition_by`, only
    the folders they ask for; rows of one value are shared out over several files if
    they are many.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame, records: int = 2000, size: int = 16 << 20) -> DataFrame:
    """Hand `df` to Python in batches fit for long texts, unless the session sets its own.

    By default a batch has 10,000 rows whatever their size, which for documents
    is tens of megabytes in each of several buffers per task.
    """
    spark = df.sparkSession
    for key, value in (("maxRecordsPerBatch", records), ("maxBytesPerBatch", size)):
        name = f"spark.sql.execution.arrow.{key}"
        if spark.sparkContext.getConf().get(name) is None:
            spark.conf.set(name, str(value))
    return df
