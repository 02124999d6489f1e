"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "skyfare",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide. In
    local mode the driver is the only executor, so ``driver_memory`` is its
    whole heap; it only applies when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.speculation", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """True when driver and executors are one process (``local``, ``local[8]``)."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach, and the session has
    already registered it. Only a local session may leave it unset: a fresh
    local folder is then taken and registered, so later calls in the same session
    agree. Elsewhere executors couldn't reach such a folder, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get(CHECKPOINT_KEY, None)
        if not configured and not is_local(sc.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="skyfare-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root.

    Each call gets its own suffix, so runs never see each other's files.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared checkpoint folder.

    Executors lost later recompute from the checkpoint files, not from the
    sources; the folder is resolved first so a session without one still works.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
