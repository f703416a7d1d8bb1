"""Session helpers: shared scratch space and a session builder for local runs.

Iterative jobs cut lineage with ``DataFrame.checkpoint()`` and sink jobs write
their outputs under the folder that the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster; only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starling-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative and sink jobs need a shared folder")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def bucketed_table(df: DataFrame, key: str | list[str], buckets: int, label: str) -> DataFrame:
    """Write ``df`` bucketed by ``key`` under the scratch root and read it back.

    Joins and aggregations on ``key`` then read the buckets in place instead
    of shuffling the table again, which matters for loop-invariant inputs of
    iterative jobs. The written files also survive the loss of executors.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    name = f"{label}_{uuid.uuid4().hex}".replace("-", "_")
    keys = [key] if isinstance(key, str) else key
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    table = spark.table(name)
    # The catalog entry has served its purpose; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "starling") -> SparkSession:
    """A local-mode session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
