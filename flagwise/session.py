"""Session helpers: shipping this package to executors and choosing a work folder.

Jobs that write artifacts (splits, models, reports, checkpoints) put them under
the shared folder named by ``spark.checkpoint.dir``. A session on a ``local``
master may leave the setting out and gets a fresh temporary folder; on a cluster
that folder would be a different disk on every machine, so the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_ZIP_PATH: str | None = None


def _package_zip() -> str:
    global _ZIP_PATH
    if _ZIP_PATH is None:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        out_dir = tempfile.mkdtemp(prefix="flagwise-pkg-")
        path = os.path.join(out_dir, "flagwise.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in base:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, root))
        _ZIP_PATH = path
    return _ZIP_PATH


def ship_package(spark: SparkSession) -> None:
    """Make ``flagwise`` importable in Python workers (once per SparkContext)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    sc.addPyFile(_package_zip())
    _SHIPPED.add(key)


def is_local(master: str) -> bool:
    """Whether driver and executors are one process on one machine."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a fresh one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not is_local(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = tempfile.mkdtemp(prefix="flagwise-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's artifacts under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/flagwise-runs/{name}-{uuid.uuid4().hex[:12]}"
    if is_local(spark.sparkContext.master) and path.startswith("file:"):
        path = os.path.abspath(path[len("file:") :])
        os.makedirs(path, exist_ok=True)
    return path
