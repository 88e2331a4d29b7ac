"""Session settings and the shared work folder.

Jobs that store intermediate or final tables (the batch runs, feed
upserts, graph iterations, streaming checkpoints) write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage, so the library reads it from the session and never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# measured shuffle sizes, coalesces small partitions and splits skewed ones;
# the session time zone is pinned so dates parsed from feed file names and
# received_at timestamps mean the same thing on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of Parquet on ``cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two waves of tasks) and adaptive execution coalesces them
    at run time; scans split files into partitions of the same size.  Keeps
    each task's working set well inside executor memory at any scale.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "reelspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint
    directory (``SparkContext.setCheckpointDir``).  Also registers it as the RDD checkpoint directory so ``DataFrame.checkpoint``
    writes there.  Raises when the session names none.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/reelspark-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it from there.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing) and lets several consumers share one computation.  Stored as
    Parquet, so the planner knows the table's true size when it chooses joins;
    after ``DataFrame.checkpoint`` it would go on with its estimate, which
    grows beyond all bounds in a loop of joins.
    """
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
