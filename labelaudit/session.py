"""Session settings and the shared folder that jobs write to.

Jobs that materialise intermediate tables, checkpoint iterative plans or
publish outputs write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). On a cluster that setting must name shared
storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "labelaudit", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.legacy.javaCharsets", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a new folder is created and set as
    the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(os.path.join(root, "rdd"))
        return root
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and outputs")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="labelaudit-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "rdd"))
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder."""
    shared_root(spark)


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` for the input folder ``source``.

    The folder depends on the input path, so reruns over the same input reuse
    it (restart, overwrite) while different inputs never share one.
    """
    full = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(full.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_root(spark), "labelaudit", job, tag)


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` of ``folder`` and read it back."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system Spark reads."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written at ``path`` (its commit marker
    exists)."""
    p, fs = _fs(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(p))


def numbered_folders(spark: SparkSession, base: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the folders ``<base>/<prefix>n``, ascending."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix) :].isdigit():
            out.append(int(name[len(prefix) :]))
    return sorted(out)
