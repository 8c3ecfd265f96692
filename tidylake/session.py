"""Session helpers: building a session and finding a shared working folder.

Jobs that write (cleaned tables, exports, audit records, checkpoints) need a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir`` (or ``spark.tidylake.workspace`` when set). Only a local
session without either setting gets a fresh folder under the system temp dir.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tidylake.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidylake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    partitions split at run time; the UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints of iterative jobs are removed once nothing refers to them,
        # so the shared checkpoint folder does not grow run after run.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def workspace(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Reads ``spark.tidylake.workspace``, then ``spark.checkpoint.dir``. A local
    session with neither gets a new temporary folder, which is also set as the
    checkpoint folder; a cluster session with neither is an error, because a
    machine-local folder is not visible to the other executors.
    """
    root = _conf(spark, WORKSPACE_CONF) or _conf(spark, CHECKPOINT_CONF)
    if root:
        _ensure_checkpoint_dir(spark, root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORKSPACE_CONF}) to a shared folder")
    root = tempfile.mkdtemp(prefix="tidylake-")
    spark.conf.set(WORKSPACE_CONF, root)
    _ensure_checkpoint_dir(spark, root)
    return root


def _ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_conf(spark, CHECKPOINT_CONF) or f"{root}/checkpoints")


def new_run_name() -> str:
    """A unique folder name that tells when a run began."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{label}/{new_run_name()}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
