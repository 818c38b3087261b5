"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session time (timestamps carry no offset),
# adaptive execution for runtime partition coalescing and skew splitting, and
# RocksDB for streaming state (large key sets stay off the JVM heap).
SESSION_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_CONF` to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(app: str = "stratus", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings and the web UI off."""
    b = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    On a cluster it must be set (``spark.checkpoint.dir``): intermediate
    results go to storage every executor can reach. Only a local-mode session
    without one gets a fresh temporary folder, since there the machine is
    the whole cluster.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
    import tempfile

    d = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    sc.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/stratus-work/{name}-{uuid.uuid4().hex[:12]}"


def write_parallelism(spark: SparkSession) -> int:
    """Least partition count for shuffles that feed partitioned file writes.

    An explicit count keeps adaptive execution from merging the shuffle into
    very few tasks, which would make a few tasks write every folder.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
