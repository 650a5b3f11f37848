"""Spark session helpers.

`shared_dir` returns the folder that jobs use for written intermediate tables,
published versions and streaming checkpoints. On a cluster that folder is
`spark.checkpoint.dir`, which must be on shared storage; only a local session
without that setting gets a fresh private folder.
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
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "feederlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC, AQE and Arrow."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compare instants, so the session zone must be UTC; feeds may repeat a name in a JSON object."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this application's written tables.

    Reads `spark.checkpoint.dir`. When it is unset and the session is local,
    a private folder is created and registered as the checkpoint folder.
    A cluster session without the setting is refused, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="feederlake-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stream_path(path: str) -> str:
    """The path of a table as a stream source takes it, be the table one file or a folder of part files.

    A stream refuses the plain path of a file, but not a pattern that only this file matches.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
