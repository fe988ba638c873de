"""Session helpers: reliable checkpoint directory and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory the session names, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's ``spark.checkpoint.dir`` the RDD checkpoint directory.

    Jobs that cut lineage (iterative connected components, replacing a table
    computed from itself) checkpoint there. The directory must be on storage
    every executor shares; a session without one is a configuration error.
    """
    path = checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a directory on shared storage before running jobs that checkpoint"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Plans that run Python on executors (page-body parsing, page-file writes,
    the paged API source) reference functions of this package, which workers
    import by name. The package directory is zipped once per application and
    added with ``addPyFile``, the same mechanism as ``--py-files``; where the
    package is already installed on the cluster this is harmless.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="kegline-pyfiles-"), "kegline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
