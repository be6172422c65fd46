"""Session construction and the shared work folder.

Jobs that write tables (published dashboards, merged logs, stream sinks and
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  A local session that has none gets a fresh private
folder, which is only acceptable because a local session has one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every promolens session needs: ANSI semantics stay on (bad
# casts raise, so parsing uses try_* functions), timestamps are UTC wall time,
# adaptive execution re-plans joins and skewed partitions at run time, and
# streaming state lives in RocksDB, off the JVM heap, because the live
# quality counts keep one de-duplication key per submission.
SESSION_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "promolens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for promolens jobs.

    ``master`` is left to the launcher when None, so the same code runs under
    ``spark-submit`` on a cluster and in ``local[N]`` tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also makes sure
    the context has a checkpoint folder for ``DataFrame.checkpoint``.

    When nothing is configured, a local session gets a private folder; a
    cluster session must name a shared folder, since executors on other
    hosts cannot see a machine-local path.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if not current:
            sc.setCheckpointDir(root)
        return root
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="promolens-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "promolens", f"{name}-{uuid.uuid4().hex[:12]}")
