"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall times and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "lumenflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (they are runtime confs)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs publish tables: the session's shared warehouse location."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) as the
    cluster names it; only when neither is set does it fall back to a folder in
    the warehouse location, which is shared storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _context_checkpoint_dir(spark)
    if not configured:
        configured = warehouse_root(spark) + "/_lumenflow_state"
    return configured.rstrip("/")


def folder_name(path: str) -> str:
    """A folder name for what belongs to ``path``: different paths never share one."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext manage this server-side
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a directory already set."""
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    root = state_root(spark) + "/rdd"
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:  # sessions without a local SparkContext use the server's setting
        return None
    return root


def cut_lineage(df):
    """Reliable checkpoint that computes the plan once.

    The rows are cached while the checkpoint files are written (so the
    checkpoint does not recompute the plan), then released; the result reads
    only the checkpoint files in the shared checkpoint directory.
    """
    return cut_lineage_counted(df)[0]


def cut_lineage_counted(df):
    """``cut_lineage`` that also returns the row count, taken while caching."""
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.count()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved, rows
