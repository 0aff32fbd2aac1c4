"""Spark session defaults and the shared folder where jobs keep their state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "dockyard", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs are planned for: AQE with skew-join
    splitting, UTC session time, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage. When it is unset
    (a local session, as in tests) a private folder is created and recorded
    in the session so that every job of the session uses the same one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder; jobs keep their state there")
        root = tempfile.mkdtemp(prefix="dockyard-state-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the state root for one job run."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: dict[tuple[str, str], str] = {}


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in tasks (as ``--py-files`` does).

    Needed only where Python runs inside tasks and the package is not
    installed on the executors. The package is zipped once per session into
    the state folder, which must be reachable as a local path here.
    """
    import shutil

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    root = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    out_dir = local_path(new_work_dir(spark, "pyfiles"))
    os.makedirs(out_dir, exist_ok=True)
    archive = shutil.make_archive(os.path.join(out_dir, name), "zip", root_dir=root, base_dir=name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED[key] = archive
