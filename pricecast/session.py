"""Spark session defaults and job output locations."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pricecast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The operators rely on a UTC session zone: stored timestamps are instants and
    trading dates are never derived from them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts: ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        configured = tempfile.mkdtemp(prefix="pricecast-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location under the work folder for one job output."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pricecast`` importable on every Python worker, once per application.

    Grouped pandas functions are pickled by reference to this package, so
    executors need it. The package is zipped in memory, stored in the shared
    work folder through the Hadoop file system API (any scheme Spark can
    write), and added with ``addPyFile``, which Spark distributes to all
    executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    target = f"{work_dir(spark).rstrip('/')}/pricecast-{uuid.uuid4().hex}.zip"
    jpath = sc._jvm.org.apache.hadoop.fs.Path(target)
    stream = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
