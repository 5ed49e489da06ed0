"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlens", driver_memory: str = "16g"
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    In local mode every executor thread lives in the driver JVM, so the
    driver heap is the memory that forest training and shuffles use.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The session's setting wins. Only when nothing is configured (a local
    development session) is a fresh private folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique output location under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def _workers_can_import(spark: SparkSession) -> bool:
    """Whether Python workers already import this package (installed or shipped with --py-files)."""

    def probe(batches):
        import importlib.util

        import pandas as pd

        ok = importlib.util.find_spec("ledgerlens") is not None
        for _ in batches:
            pass
        yield pd.DataFrame({"ok": [ok]})

    try:
        return all(r["ok"] for r in spark.range(1).mapInPandas(probe, "ok boolean").collect())
    except Exception:
        return False


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run pandas code inside tasks call this. When the workers
    already import the package nothing happens; otherwise it is zipped on the
    driver and distributed with `addPyFile`, the same route `--py-files` takes.
    """
    import shutil

    import ledgerlens

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if _workers_can_import(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(ledgerlens.__file__))
    out_dir = tempfile.mkdtemp(prefix="ledgerlens-py-")
    archive = shutil.make_archive(os.path.join(out_dir, "ledgerlens"), "zip", os.path.dirname(pkg_dir), "ledgerlens")
    sc.addPyFile(archive)
