"""Session helpers: a tuned local session for tools and tests, and the shared work folder.

On a cluster the session is created by the platform; jobs only read settings from it.
The shared folder (``spark.checkpoint.dir``) holds checkpoints, saved models and stream
state. It must be visible to every executor, so a machine-local folder is only created
when the session runs in local mode and no folder was configured.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Fallback folders of local sessions without the setting, one per application.
_LOCAL_FOLDERS: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ticketsift") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder, taken from ``spark.checkpoint.dir``.

    The configured folder itself is used (not the per-application subfolder Spark makes
    for RDD checkpoints), so stored models and stream checkpoints outlive the session
    and a restarted job finds them. When the setting is absent and the session is
    local, a fresh folder under the system temp directory is created once per
    application and used as the checkpoint folder (the setting itself is static and
    cannot be changed on a running session), so tests and single-machine runs work
    without configuration. On a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach")
    app = sc.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="ticketsift-")
        sc.setCheckpointDir(_LOCAL_FOLDERS[app])
    return _LOCAL_FOLDERS[app]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)
