"""Session settings and the shared folder the jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Tasks for each core where rows take long, so that none runs as long as the whole step.
TASKS_PER_CORE = 4


def build_session(app_name: str = "jobsift", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the rules assume: UTC clock, ANSI casts,
    adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("JOBSIFT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Dates in the rules are UTC dates; pin the session clock to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session that names none gets a fresh folder, recorded in the
    session so later calls agree.  On a cluster the setting is required, since
    executors cannot see each other's local folders.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="jobsift-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's tables that no earlier run has used."""
    return f"{shared_root(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back, so that later
    steps neither repeat the work nor depend on the executors that did it."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """The rows dealt out by key to a few tasks per core.  Spark sizes tasks by bytes, which
    leaves cores idle, or each with one long task, when every row takes long, as with rules
    on texts."""
    return df.repartition(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, *key)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a table as Parquet to a path nobody is reading from."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the fully written tables in a folder, sorted.  Asks the store
    that Spark writes to, so it sees HDFS and object storage too."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return []
    found = [f.getPath() for f in store.listStatus(path)]
    done = "_SUCCESS"
    return sorted(p.getName() for p in found
                  if store.exists(spark._jvm.org.apache.hadoop.fs.Path(p, done)))
