"""Session construction and the shared folders jobs write into."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# handling, Arrow for pandas exchange and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

WAREHOUSE_CONF = "spark.eventide.warehouse"

# Layout version of the tables jobs write (keyed tables, landed logs).
TABLES_VERSION = 3


def build_session(app: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_CHECKPOINTS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be storage every executor can
    reach).  Only a local-mode session without it gets a private folder of its
    own, so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = _LOCAL_CHECKPOINTS.get(id(sc))
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="eventide-ckpt-")
        _LOCAL_CHECKPOINTS[id(sc)] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for the tables jobs write: ``spark.eventide.warehouse`` or a
    sub-folder of the checkpoint folder."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if not path:
        path = checkpoint_dir(spark) + f"/eventide-tables-v{TABLES_VERSION}"
    return path.rstrip("/")


def source_tag(root: str) -> str:
    """Short stable name for an input folder, so tables written from different
    inputs never mix."""
    import hashlib

    clean = root.rstrip("/")
    base = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(clean))[:40]
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Location of the written table ``name`` (per input folder ``root``)."""
    path = f"{warehouse_dir(spark)}/{name}"
    return f"{path}/{source_tag(root)}" if root else path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_fs_path(path), exist_ok=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs whose tasks run Python code (pandas functions, table functions) need
    the package on the executors; it is zipped and distributed with the job.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="eventide-py-")
    archive = os.path.join(out, "eventide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
