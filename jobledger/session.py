"""Session helpers: a local session for trying the library, and the shared output folder.

Jobs that write tables (snapshots, next versions of tables, invoice documents,
ingested files) write under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor can reach. Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "jobledger", cores: str = "*") -> SparkSession:
    """A local session configured the way the library expects: UTC, AQE on, no UI.

    Written tables and checkpoints go to a fresh temporary folder, named in
    ``spark.checkpoint.dir`` when the session is built.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="jobledger-"))
        .getOrCreate()
    )
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh temporary
    folder is made and registered as the checkpoint folder. On a cluster the
    setting is required, since a machine-local folder is not visible to other
    executors and does not survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder to run jobs that write tables")
    root = tempfile.mkdtemp(prefix="jobledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job under :func:`work_root`."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table under the shared folder and read it back.

    Cuts the lineage at an expensive step: the rows survive lost executors and
    later stages read them instead of computing them again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """A plain file-system path from a ``file:`` URI (for Python-side file writes)."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
