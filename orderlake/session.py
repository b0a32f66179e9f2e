"""Session settings and the shared folder for tables that jobs write.

Jobs that persist state (Silver, the warehouse, stream checkpoints) write under
the folder that the cluster names in ``spark.checkpoint.dir``. That folder must
be on shared storage so that a lost executor or a restarted driver still sees
every committed file. Only a local session (tests, a laptop) without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a data team would put in spark-defaults for these jobs: adaptive
# execution coalesces small shuffles, splits skewed join partitions (the orphan
# order id and the hot product) and turns small joins into broadcasts at run
# time, after measuring the real size of the smaller side. RocksDB keeps the state
# of streams on disk, so it isn't limited by executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Session key remembering the folder made for a local session without
# spark.checkpoint.dir, so that every job of that session shares it.
_LOCAL_ROOT_KEY = "orderlake.localSharedRoot"


def build_session(master: str | None = None, app_name: str = "orderlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new temporary
    folder is created and registered as the checkpoint folder. On a cluster
    the setting is required, because a machine-local folder would not survive
    the loss of that machine.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    local_root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if local_root:
        return local_root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="orderlake-")
    spark.conf.set(_LOCAL_ROOT_KEY, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
