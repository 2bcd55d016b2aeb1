"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a flow job wants on any cluster: adaptive execution for skewed
# groups and joins, UTC times, Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "flowforge", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, laptops)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.shuffle.partitions",
                       str(shuffle_partitions or cores)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system (HDFS, object
    store). Only a local session without the setting gets a fresh temporary
    folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_DIRS:
            if not _is_local(spark):
                raise ValueError("set spark.checkpoint.dir to a shared folder")
            _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="flowforge-")
        path = _LOCAL_DIRS[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/flowforge/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for restartable jobs: the same job, key and state layout give the same folder."""
    from flowforge import STATE_VERSION
    safe = "".join(ch if ch.isalnum() else "_" for ch in key)[-80:]
    return f"{shared_dir(spark)}/flowforge/{job}/v{STATE_VERSION}-{safe}-{hash_text(key) % 10**12}"


def hash_text(text: str) -> int:
    """A process-independent hash of a string (Python's own hash is salted)."""
    return int(hashlib.sha1(text.encode("utf-8")).hexdigest()[:15], 16)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(uri: str) -> str:
    """A ``file:`` URI or plain path as a plain local path."""
    return uri[5:] if uri.startswith("file:") else uri


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop so any shared file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, False).close()


def list_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of files and folders in ``path`` starting with ``prefix`` (empty if absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix):
            names.append(name)
    return sorted(names)


__all__ = ["local_session", "shared_dir", "run_dir", "state_dir", "cut_lineage",
           "exists", "create_marker", "list_names", "local_path", "hash_text"]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flowforge`` importable in Python workers (once per application).

    Stages that run Python on executors (capture frame walking, model
    training) need the package there; it is zipped once and distributed with
    ``addPyFile``. Deployments that already ship it with ``--py-files`` pay one
    small extra file.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    folder = local_path(base) if (base.startswith("file:") or "://" not in base) else tempfile.mkdtemp()
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"flowforge-{app}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
