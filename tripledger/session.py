"""Session settings and the shared folder that jobs write snapshots and stream state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive query execution with skew-join
# splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tripledger") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and stream state: the one the cluster names
    in spark.checkpoint.dir (or set with SparkContext.setCheckpointDir).

    Only a single-machine (local[...]) session gets a fresh folder when none is set. A cluster
    without one is an error: its machines would not see each other's files."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="tripledger-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tripledger/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Save df as Parquet in the shared folder and read it back: later steps, and tasks that run again
    after an executor is lost, read the files instead of computing the plan again. Spark also knows
    the saved size, so it picks the join that suits it. ``job`` names the step for readers."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved
