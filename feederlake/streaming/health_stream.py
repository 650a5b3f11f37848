"""Streaming sync health: per-source figures kept current as run log rows land.

The run log is read with the file source and aggregated per source by a
stateful streaming aggregation (count, status of the highest run id, latest
successful finish). Spark keeps that state in the checkpoint, so a restart
resumes without counting a row twice, and no watermark is set, so a late
run still counts. Each micro-batch writes the complete per-source result as
a new version; staleness and the alert flag depend on the reading instant
and are derived when the result is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.plans.sync import sync_health_state, sync_health_view
from feederlake.session import stream_path

POINTER_SCHEMA = "epoch long, path string"


def sync_log_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.SYNC_LOG)
            .option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(path)))


def run_health_stream(spark: SparkSession, log_rows: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute"):
    """Start the per-source aggregation; each batch writes the full result under `out`."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{out}/epoch={epoch_id:09d}"
        batch.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(epoch_id, path)], POINTER_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{out}/_pointers")

    writer = (sync_health_state(log_rows).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_health(spark: SparkSession, out: str, as_of: dt.datetime = schemas.AS_OF,
                max_age_minutes: int = 180) -> DataFrame:
    """The latest per-source result with age and alert at `as_of`."""
    ptr = spark.read.schema(POINTER_SCHEMA).parquet(f"{out}/_pointers")
    path = ptr.orderBy(F.desc("epoch")).first()["path"]
    return sync_health_view(spark.read.parquet(path), as_of, max_age_minutes)
