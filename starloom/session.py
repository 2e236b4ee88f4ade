"""Session settings and the shared work folder.

All computations assume the session time zone is UTC: dates of instants,
month buckets and cursor texts are UTC by definition. ``ensure_utc`` pins it.

Tables written by loads and lineage cuts go to the shared folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Private folders of local sessions started without a shared folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "starloom", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings the library expects (tests, benchmarks)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every date rule here is defined in."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session gets
    a private folder (and the setting is filled in); a cluster session fails,
    because a machine-local folder is not visible to its executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if _LOCAL_ROOTS.get(sc.applicationId):
        return _LOCAL_ROOTS[sc.applicationId]
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running loads on a cluster")
    root = tempfile.mkdtemp(prefix="starloom-")
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back, so that several steps share its computation."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root
