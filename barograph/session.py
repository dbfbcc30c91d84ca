"""Session settings and the shared work folder that jobs write into.

Every timestamp in the weather tables is a UTC instant, and calendar days,
clock hours and weeks are UTC days, hours and weeks.  Entry points therefore
pin ``spark.sql.session.timeZone`` to UTC before they build a plan.

Jobs that write (ingest, migration, sync, embeddings, streams) put their
tables under the folder the cluster names in ``spark.checkpoint.dir``: a
shared file system that survives the loss of any executor.  Each run takes a
fresh sub-folder, so a rerun never mixes with an earlier one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  A local-mode session without
    it gets a private folder, registered as the session's checkpoint folder,
    so tests and single-machine runs work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="barograph-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    root = checkpoint_root(spark)
    run = f"{label}-{uuid.uuid4().hex[:12]}"
    if "://" in root:
        return f"{root.rstrip('/')}/{run}"
    path = os.path.join(root, run)
    os.makedirs(path, exist_ok=True)
    return path


def join_path(base: str, *parts: str) -> str:
    """Join path pieces for local paths and URLs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def next_attempt(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The folder that holds or shall hold what belongs at ``path``, and whether it is complete.

    Files of a write that stopped stay where they are, unread: the next write takes
    ``path-2``, and so on.
    """
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    attempt, number = path, 1
    while not (done := is_written(spark, attempt)) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(attempt)):
        number += 1
        attempt = f"{path}-{number}"
    return attempt, done


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and hold a finished write."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(pattern, "_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return [f.getPath().getParent().toString() for f in found or []]


def partition_values(spark: SparkSession, path: str) -> list[str]:
    """Values of the ``column=value`` folders in ``path``, in order; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(name.partition("=")[2] for name in names if "=" in name)


_SHIPPED: set = set()


def ship_to_executors(spark: SparkSession, package_dir: str) -> None:
    """Make a local Python package importable in Python workers, once per context.

    Plans that run Python on executors (the fetch, pandas UDFs, NumPy
    blocks) need their package there.  When it is not installed on the
    cluster, it is zipped and added with ``addPyFile``, as ``--py-files``
    would.  The zip goes to a run folder of the checkpoint root when that
    is a local path, and to a driver-side folder otherwise; Spark's file
    server distributes it from there.
    """
    package_dir = os.path.abspath(package_dir)
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    root = checkpoint_root(spark)
    folder = new_run_dir(spark, "pyfiles") if "://" not in root else tempfile.mkdtemp(prefix="barograph-pyfiles-")
    name = os.path.basename(package_dir)
    archive = os.path.join(folder, f"{name}.zip")
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def ship_barograph(spark: SparkSession) -> None:
    """Make this package importable in Python workers (see :func:`ship_to_executors`)."""
    ship_to_executors(spark, os.path.dirname(os.path.abspath(__file__)))
