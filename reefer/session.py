"""Session settings and shared working folders.

Jobs that land tables write below the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting gets a
fresh folder under the system temporary directory; a cluster session
without it is refused, because a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def builder(app_name: str = "reefer", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings the jobs assume.

    UTC session time zone (raw timestamps are local wall-clock time stored
    without a zone, so no conversion may happen), adaptive execution with
    skew-join handling, and Arrow transfer for the few pandas steps.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when unset on a local master."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        # Spark fixes the setting when the session starts, so the context keeps the folder from here on.
        value = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="reefer-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/reefer-runs/{name}-{uuid.uuid4().hex[:12]}"
