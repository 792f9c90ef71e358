"""Session construction and the shared work folder.

Jobs that must cut lineage or stage files write them under the folder that the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test run) does :func:`work_root` pick a fresh local folder and
record it in the session, so later calls share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON with a repeated object key is still JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dockline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged files and written tables.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise the folder
    given to ``SparkContext.setCheckpointDir``; otherwise (a laptop or a test
    run) a fresh local folder, chosen once per application and also set as
    the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        current = sc.getCheckpointDir()
        if current:
            _LOCAL_ROOTS[app] = current.rstrip("/").rsplit("/", 1)[0]
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="dockline-")
            sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the work root that no earlier run has used."""
    path = f"{work_root(spark)}/dockline/{purpose}-{uuid.uuid4().hex[:12]}"
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """The same path for a stream, which then takes a file or a folder of files.

    A stream refuses a plain path to a single file; a pattern may match either.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
