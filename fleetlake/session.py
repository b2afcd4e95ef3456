"""Session helpers: where jobs keep their working tables, and how files are listed.

Jobs that write (streams, refreshes) keep their tables under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder, which is then also set
as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="fleetlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{checkpoint_root(spark)}/fleetlake-{name}-{uuid.uuid4().hex[:12]}"


def share_listings(spark: SparkSession) -> None:
    """Let a few tasks per core list many files or folders, unless the session says otherwise.

    Spark starts a task for each of them, up to 10,000, and a task takes far
    longer to start than a file to list.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
