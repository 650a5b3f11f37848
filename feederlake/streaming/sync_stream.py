"""Streaming sync: keep the tables and public layers current as pages land.

Landed pages are read with Structured Streaming's file source and handled
in `foreachBatch`. A micro-batch takes all files that have landed since the
last one: it rewrites every bucket of the table that its polls touch, so a
backlog taken file by file would rewrite the table once per file. Each
micro-batch:

1. appends its pages to a landed-pages table partitioned by poll, and one
   small verdict row per page (problem, feature count) to a verdict table;
   each page body is parsed for its verdict once, when it lands, and
   re-delivered copies are harmless (both are deduplicated on
   (poll_id, page_offset));
2. finds, from the verdicts alone, polls that became decidable: failed (a
   page is not a JSON object or is an error body) or complete (every page
   from offset 0 up to the empty last one has landed), and that the run log does
   not list yet; only those polls' partitions of landed pages are read again;
3. merges the accepted features of the newly complete polls into the buckets
   that they touch of the merge state, which keeps for every value the
   (poll_id, seq) order of the row that set it. A poll that lands late therefore still ranks by poll order,
   and replaying a poll changes nothing;
4. quarantines rejected features, writes the new state version, republishes
   the same buckets of the public layer behind the privacy audit, and only then makes the new
   state current and logs one run per poll. A refused publication leaves
   both the state and the published layers as they were.

No watermark is used: a late 'restored' update must never be dropped. The
streaming checkpoint records which files were consumed, so a restart
neither loses nor re-reads a batch; the run log makes applying a poll
idempotent even if a batch is replayed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake import schemas
from feederlake.operators import merge, normalize, redact
from feederlake.plans.sync import (FEEDER_SOURCE, OUTAGE_SOURCE, append_quarantine, log_event, log_events,
                                   read_sync_log)
from feederlake.session import stream_path
from feederlake.sinks.publish import current_publication, publish
from feederlake.sinks.versions import VersionedTable, changed, number_of_buckets, touched_buckets
from feederlake.sources import feeds
from feederlake.sources.layers import distinct_outages, latest_feeders

PAGE_SIZE = 1000


def page_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed feed pages as a stream; `path` is a table, one file or a folder of part files.

    A micro-batch takes all files that have landed, or at most `files_per_batch` of them.
    """
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


VERDICT_SCHEMA = ("poll_id long, page_offset long, fetched_at timestamp, problem string, "
                  "n_features int, error string")


def page_verdicts(pages: DataFrame) -> DataFrame:
    """One small row per landed page: its problem, feature count and error text."""
    parsed = feeds.parse_pages(pages)
    msg = F.when(F.col("problem") == "not_json",
                 F.format_string("page %d: body is not a JSON object", F.col("page_offset"))) \
           .when(F.col("problem") == "error_body",
                 F.format_string("page %d: service error %s", F.col("page_offset"), F.col("error_text")))
    return parsed.select("poll_id", "page_offset", "fetched_at", "problem",
                         F.col("n_features").cast("int").alias("n_features"), msg.alias("error"))


def decidable_polls(verdicts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(poll_id, valid, run_at, error) for polls that have failed or fully landed.

    Works on page verdicts only (no page bodies): a poll is failed as soon as a bad page has landed, and complete
    when no page is missing between offset 0 and its empty last page. If all offsets are multiples of `page_size`,
    pages are that far apart, however many features they hold; else each page starts where the one before it ended.
    """
    v = verdicts.dropDuplicates(["poll_id", "page_offset"])
    ahead = F.lead("page_offset").over(Window.partitionBy("poll_id").orderBy("page_offset")) - F.col("page_offset")
    offset = F.col("page_offset")
    per = v.withColumn("ahead", ahead).groupBy("poll_id").agg(
        F.bool_or(F.col("problem").isNotNull()).alias("failed"),
        F.min(offset).alias("first"),
        F.min(F.when(F.col("problem").isNull() & (F.col("n_features") == 0), offset)).alias("last"),
        F.min(F.when(offset % page_size != 0, offset)).alias("uneven"),
        F.min(F.when(~F.col("ahead").eqNullSafe(F.lit(page_size)), offset)).alias("even_gap"),
        F.min(F.when(~F.col("ahead").eqNullSafe(F.col("n_features")), offset)).alias("gap"),
        F.min("fetched_at").alias("run_at"),
        F.min_by("error", F.when(F.col("problem").isNotNull(), offset)).alias("error"))
    gap = F.when(F.col("uneven") <= F.col("last"), F.col("gap")).otherwise(F.col("even_gap"))
    complete = (F.col("first") == 0) & (F.coalesce(gap, F.col("last")) >= F.col("last"))
    return per.where(F.col("failed") | complete).select("poll_id", (~F.col("failed")).alias("valid"), "run_at", "error")


class FeedSyncStream:
    """One feed leg as a streaming job; see the module docstring."""

    def __init__(self, spark: SparkSession, work: str, public_root: str, fmt: str,
                 initial_state: DataFrame, other_layer: tuple[str, DataFrame]):
        self.spark, self.work, self.public_root, self.fmt = spark, work, public_root, fmt
        self.layer, key = ("outages_public", "outage_id") if fmt == feeds.GEOJSON else ("feeders_public", "feeder_id")
        self.state = VersionedTable(spark, f"{work}/state", key, initial_state.schema)
        self.log_path = f"{work}/sync_log"
        self.landed_path = f"{work}/landed"
        self.verdict_path = f"{work}/page_verdicts"
        self.source = OUTAGE_SOURCE if fmt == feeds.GEOJSON else FEEDER_SOURCE
        if self.state.current() is None:
            self.state.commit(0, self.state.write(initial_state))
        self.other_name, self.other_layer = other_layer

    # Format-specific steps -------------------------------------------------
    def _triage(self, rows: DataFrame) -> DataFrame:
        if self.fmt == feeds.GEOJSON:
            return normalize.outage_feed_triage(rows)
        return normalize.feeder_feed_resolved(rows)

    def _merge(self, state: DataFrame, accepted: DataFrame) -> DataFrame:
        if self.fmt == feeds.GEOJSON:
            return merge.merge_outage_state(state, merge.outage_feed_state(accepted, F.col("run_at")))
        return merge.merge_feeder_state(state, merge.feeder_feed_state(accepted, F.col("run_at")))

    def table(self, state: DataFrame) -> DataFrame:
        if self.fmt == feeds.GEOJSON:
            return merge.outages_table(merge.outage_state_flat(state))
        return merge.feeder_state_table(state)

    def _public(self, table: DataFrame) -> DataFrame:
        if self.fmt == feeds.GEOJSON:
            return redact.outages_public(table, dedupe=False)
        return redact.feeders_public(table, latest=False)

    def _publish(self, parts: dict, touched: list[int]) -> bool:
        """Publishes the touched buckets; what isn't published yet, or was cut otherwise, as a whole."""
        public = current_publication(self.spark, self.public_root).layers
        size = number_of_buckets(parts)
        partly = self.layer in public and number_of_buckets(public[self.layer]) == size
        layers = {self.layer: self._public(self.table(self.state.read(parts, touched if partly else None)))}
        if self.other_name not in public:
            layers[self.other_name] = self.other_layer
        return publish(self.spark, self.public_root, layers, {self.layer: touched} if partly else None, size)[0]

    # Micro-batch ------------------------------------------------------------
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = self.spark
        batch_pages = batch.select(*schemas.FEED_PAGES.fieldNames())
        batch_pages.write.mode("append").partitionBy("poll_id").parquet(self.landed_path)
        # Without copies, pages are dealt evenly over tasks, however few files brought them.
        page_verdicts(feeds.dedupe_pages(batch_pages)).write.mode("append").parquet(self.verdict_path)
        landed = spark.read.parquet(self.landed_path)
        decided = decidable_polls(spark.read.schema(VERDICT_SCHEMA).parquet(self.verdict_path))
        logged = read_sync_log(spark, self.log_path).select(F.col("run_id").alias("poll_id"))
        new = decided.join(logged, "poll_id", "left_anti").orderBy("poll_id").collect()
        if not new:
            return
        valid_ids = [r["poll_id"] for r in new if r["valid"]]
        if valid_ids:
            rows = feeds.feature_rows(landed.where(F.col("poll_id").isin(valid_ids)), self.fmt, decided)
            staged_path = f"{self.work}/staged/{epoch_id}-{uuid.uuid4().hex[:8]}"
            self._triage(rows).write.parquet(staged_path)
            staged = spark.read.parquet(staged_path)
        if self.fmt == feeds.ESRI and valid_ids:
            bad = {r["poll_id"] for r in staged.where("geom_type = 'error'").select("poll_id").distinct().collect()}
            new = [r.asDict() | ({"valid": False, "error": "unsupported esri geometry"} if r["poll_id"] in bad else {})
                   for r in new]
            valid_ids = [r["poll_id"] for r in new if r["valid"]]
            staged = staged.where(F.col("poll_id").isin(valid_ids))
        for r in new:
            if not r["valid"]:
                log_event(spark, self.log_path, r["poll_id"], 0, r["run_at"], r["run_at"], self.source, 0,
                          f"error: {r['error']}")
        if not valid_ids:
            return
        append_quarantine(staged.where(F.col("reason").isNotNull()), self.work)
        accepted = staged.where(F.col("reason").isNull())
        counts = {r["poll_id"]: r["n"] for r in accepted.groupBy("poll_id").agg(F.count("*").alias("n")).collect()}
        version, parts = self.state.current()
        touched = touched_buckets(accepted, self.state.key, number_of_buckets(parts))
        merged = self.state.write(self._merge(self.state.read(parts, touched), accepted), number_of_buckets(parts))
        parts = changed(parts, merged, touched)
        published = self._publish(parts, touched)
        if published:
            self.state.commit(version + 1, parts)
        status = "ok" if published else "error: publication refused by the privacy audit"
        log_events(spark, self.log_path, [
            (r["poll_id"], 0, r["run_at"], r["run_at"], self.source,
             int(counts.get(r["poll_id"], 0)) if published else 0, status) for r in new if r["valid"]])

    def current_table(self) -> DataFrame:
        return self.table(self.state.read(self.state.current()[1]))


def run_sync_stream(spark: SparkSession, job: FeedSyncStream, pages: DataFrame, checkpoint: str,
                    available_now: bool = True, interval: str = "5 minutes"):
    """Start the stream; with `available_now`, process what has landed and stop."""
    writer = pages.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def outage_stream_job(spark: SparkSession, work: str, public_root: str, outages: DataFrame,
                      feeders: DataFrame) -> FeedSyncStream:
    return FeedSyncStream(spark, work, public_root, feeds.GEOJSON, merge.outage_state(distinct_outages(outages)),
                          ("feeders_public", redact.feeders_public(feeders)))


def feeder_stream_job(spark: SparkSession, work: str, public_root: str, feeders: DataFrame,
                      outages: DataFrame) -> FeedSyncStream:
    return FeedSyncStream(spark, work, public_root, feeds.ESRI, merge.feeder_state(latest_feeders(feeders)),
                          ("outages_public", redact.outages_public(outages)))
