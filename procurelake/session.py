"""Session helpers: recommended settings and the shared state folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins and splits skewed
# partitions at run time. The session time zone is left alone: every time
# in the data is zone-less and is formatted from its fields.
# Apply them before the first streaming query of a checkpoint starts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (newest version per id) grows with the number of ids;
    # RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch of rows for a Python worker is held by the executor and the worker
    # at once. Long texts make the default of 64 MB a large part of both.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def state_root(spark: SparkSession) -> str:
    """Return the shared folder for job state (ledger, landing, silver).

    The folder is the one the cluster names in ``spark.checkpoint.dir``.
    Only a local session without that setting gets a fresh temporary
    folder; on a cluster a machine-local folder would not be shared by
    the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="procurelake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the state root for one job run."""
    return f"{state_root(spark)}/procurelake/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared state folder and read it back.

    Cuts the lineage: later steps read finished files, which outlive the
    executors that wrote them, and nothing before this point runs twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
