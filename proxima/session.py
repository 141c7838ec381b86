"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    On a cluster the setting names storage every executor can reach, and lineage
    is cut by writing there.  Only a local session without the setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="proxima-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts lineage in one job (a reliable ``checkpoint()`` of an uncached
    plan computes it twice) and the written copy survives lost executors.
    """
    spark = df.sparkSession
    return spark.read.parquet(write_scratch(df, name))


def write_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder, which ``discard`` may remove later.

    Neighbouring homes have the same sites nearby, which this codec makes more of than the default one.
    """
    df.write.mode("error").option("compression", "zstd").parquet(path)
    _WRITTEN.add(path)


def write_scratch(df: DataFrame, name: str = "stage") -> str:
    """Write ``df`` to a new folder under the shared folder and return its path.

    The folder is removed when the application ends, or earlier by ``discard``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _WRITTEN.add(path)
    df.write.parquet(path)
    files, target = _file_system(spark, path)
    files.deleteOnExit(target)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``write_scratch`` or ``write_folder`` made in this process."""
    if path not in _WRITTEN:
        raise ValueError(f"not a folder that this process wrote: {path}")
    files, target = _file_system(spark, path)
    files.delete(target, True)
    _WRITTEN.discard(path)


_WRITTEN: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()), target


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make the Python package in ``package_dir`` importable on executors.

    Zips the package once per application and adds it with ``addPyFile``, as
    ``--py-files`` would, so Python tasks (pandas map steps) can import the
    helpers they call.
    """
    import os
    import zipfile

    root = os.path.abspath(package_dir)
    key = (spark.sparkContext.applicationId, root)
    if key in _SHIPPED:
        return
    base = shared_dir(spark)
    folder = base[len("file:"):] if base.startswith("file:") else tempfile.mkdtemp(prefix="proxima-code-")
    target = os.path.join(folder, f"{os.path.basename(root)}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as z:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors (see ``ship_package``)."""
    import os

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
