"""Session settings and the shared working folder.

Jobs that cut lineage or stage output use the cluster's reliable checkpoint folder, named
by ``spark.checkpoint.dir``. It is read from the session; only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution with skew-join splitting and
# partition coalescing, UTC session time, ANSI SQL, and removal of checkpoint files once
# the DataFrames that wrote them are gone (reports materialise their inputs).
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ordersight", **conf) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (keys with dots as strings)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the context or in ``spark.checkpoint.dir``. A local-mode
    session without one gets a new temporary folder; on a cluster that is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordersight-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and return a DataFrame reading it.

    Used before a result fans out into several branches (aggregate and join back, hot-key
    lists, bounds then report): each branch then scans the stored rows instead of
    recomputing the whole plan that produced them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it.

    As :func:`materialize`, for tables of many rows: the rows are compressed, and each branch
    reads only the columns that it needs.
    """
    path = work_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ordersight/{purpose}-{uuid.uuid4().hex[:12]}"
