"""Session helpers: recommended settings, the shared checkpoint folder and
per-run output folders.

Iterative jobs cut their lineage with reliable ``checkpoint()`` into the folder
named by ``spark.checkpoint.dir``.  On a cluster that folder must be set by the
deployment (a shared file system or object store); only a ``local[...]``
session without one gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def build_session(master: str = "local[8]", app_name: str = "playlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on (UTC session time zone, a
    checkpoint folder) and make the package importable by Python workers."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Per-key row limits (first 400 / 5,000 plays of a listener) are planned as
    # map-side window group limits up to this size, so a listener holding a
    # large share of the log never reaches one task whole.
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10000")
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers once
    per application (``addPyFile`` of a zip built from the sources).  Cluster
    deployments install the package on the executors or pass it with
    ``--py-files`` instead."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="playlens-pkg-")
    archive = os.path.join(folder, "playlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``.  A local-mode session without one gets a
    fresh private folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running playlens jobs")
    folder = tempfile.mkdtemp(prefix="playlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


PARTITION_BYTES = 8 << 20


def cut_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with a partition for every ``PARTITION_BYTES`` of the table at
    ``path``, where that is more than the session says.  Spark joins small ones up to its
    advisory size, so a task's memory does not grow with the table."""
    fs, target = file_system(spark, path)
    wanted = -(-fs.getContentSummary(target).getLength() // PARTITION_BYTES)
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if wanted > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(initial, str(wanted))


def output_root(spark: SparkSession) -> str:
    """Where jobs write result tables when no folder is passed.

    ``spark.playlens.output.dir`` if set, else a ``playlens-results`` folder in the
    folder that ``spark.checkpoint.dir`` names, where later sessions find it again.
    (Spark keeps a session's own checkpoints in a subfolder with a new name each time.)
    """
    configured = spark.conf.get("spark.playlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/playlens-results"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder for one run of one job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def source_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a job that continues where its last run on ``source`` ended."""
    return f"{output_root(spark)}/{name}/source-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path in it.  A path
    without a scheme lies in the session's default file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence test that works for any Hadoop file system."""
    fs, target = file_system(spark, path)
    return bool(fs.exists(target))
