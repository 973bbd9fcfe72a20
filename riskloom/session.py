"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "riskloom.output.dir"


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and its skew handling splits oversized join partitions. The
    session time zone is UTC so that conversions between naive and zoned
    timestamps never shift by a daylight-saving offset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    When the setting is absent, a local session uses its warehouse folder; on a
    cluster, whose executors may not see that folder, it is an error. The folder is
    registered with the SparkContext so that ``DataFrame.checkpoint()`` writes there.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs that write tables put them when no path is given.

    ``riskloom.output.dir`` wins; otherwise a ``riskloom`` folder under the
    checkpoint root.
    """
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/riskloom"


def job_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a job's table for one data folder: the same one on every run."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{name}/{key}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (never reused, never removed)."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read again.

    What follows starts from files, so plans stay small in loops and a lost
    executor costs no earlier step.
    """
    path = fresh_path(df.sparkSession, f"intermediate/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
