"""Session construction and the shared work area.

Jobs that persist results (models, predictions, stream state) write under
the folder named by ``spark.checkpoint.dir``; on a cluster that is a shared
file system every executor can reach. A local session without that setting
gets a fresh folder of its own, so tests and single-machine runs work too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kiln", extra: dict | None = None) -> SparkSession:
    """A session tuned for this library: AQE on, UTC, Arrow, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "4096")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job state")
        path = tempfile.mkdtemp(prefix="kiln-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_area(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint folder, e.g. for a stream's state."""
    return os.path.join(ensure_checkpoint_dir(spark), "kiln", *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's written outputs."""
    return work_area(spark, "runs", job, uuid.uuid4().hex[:12])


def table_path(root: str, name: str) -> str:
    """Location of one Parquet table inside a table folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read one of the Parquet input tables from ``root``."""
    return spark.read.parquet(table_path(root, name))


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (Pandas UDFs and Arrow maps
    pickle functions by reference). Zips the installed package once per
    session and adds it with ``addPyFile``."""
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="kiln-pyfiles-")
    zip_path = os.path.join(out_dir, "kiln.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("kiln", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED[key] = zip_path


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it.

    Used where a long plan is reused several times: later stages start from
    the written data (which survives the loss of executors) instead of
    re-planning and re-running the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
