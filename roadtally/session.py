"""Session settings and the shared working folder.

Jobs that must cut lineage or stage intermediate files use the folder the
cluster names in ``spark.checkpoint.dir``; a local folder is only chosen when
no such setting exists (a laptop or a test run).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC dates, adaptive execution with skew splitting
# and partition coalescing. Sizes are left to the cluster's own defaults.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "roadtally") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only when neither is set does it create a local folder and register it,
    which is right for a single-machine session and nowhere else.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = tempfile.mkdtemp(prefix="roadtally-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on executors, whatever their working
    directory: zip it once per session and add it with ``addPyFile``.

    Jobs with Python steps (file readers, model calls) call this before
    building their plans; it does nothing the second time.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-py-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
