"""Session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_CONF = "tillcraft.output.dir"


def build_session(master: str | None = None, app_name: str = "tillcraft",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def output_base(spark: SparkSession) -> str:
    """Shared base folder for job outputs.

    Uses ``tillcraft.output.dir`` when set, else the session's checkpoint
    folder, else the warehouse folder where the cluster keeps its tables.
    All must be visible to every executor, so a machine-local default is
    never invented here.
    """
    try:
        explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    except Exception:
        explicit = None
    base = explicit or checkpoint_dir(spark)
    if not base:
        try:
            base = spark.conf.get("spark.sql.warehouse.dir", None)
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_CONF}) to a folder every executor can reach.")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared output base."""
    return f"{output_base(spark)}/tillcraft-runs/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a fresh run folder, so that later steps neither
    compute it again nor depend on the executor that did."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: if the SparkContext has no
    checkpoint folder yet, use one under the shared output base."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(output_base(spark) + "/tillcraft-checkpoints")
