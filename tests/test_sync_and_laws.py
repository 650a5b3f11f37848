"""Sync runs against the stream and the one-shot merge, and laws of the geometry operators."""

import os

import numpy as np
from pyspark.sql import functions as F

from feederlake.operators import merge, normalize
from feederlake.plans import jobs
from feederlake.sources import feeds
from feederlake.sources.layers import distinct_outages, read_layer
from tests.compare import rows_of_spark


def root(scale="sf0.001"):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def test_outage_stream_equals_one_shot_merge_with_run_times(spark):
    r = root()
    pages = read_layer(spark, r, "outage_pages")
    accepted = normalize.accepted_outages(normalize.outage_feed_triage(feeds.feature_rows(pages, feeds.GEOJSON)),
                                          keep_run_at=True)
    one_shot = merge.outage_upsert(distinct_outages(read_layer(spark, r, "outages")), accepted, now_col="run_at")
    streamed = jobs.outage_sync_stream(spark, r)
    assert rows_of_spark(streamed.select(*merge.OUTAGE_COLUMNS)) == rows_of_spark(one_shot)


def test_feeder_stream_equals_one_shot_merge(spark):
    r = root()
    pages = read_layer(spark, r, "feeder_pages")
    rows = feeds.feature_rows(pages, feeds.ESRI)
    bad = normalize.unsupported_geometry_polls(rows)
    accepted = normalize.accepted_feeders(normalize.feeder_feed_triage(rows), keep_run_at=True) \
        .join(bad, "poll_id", "left_anti")
    from feederlake.sources.layers import latest_feeders
    one_shot = merge.feeder_upsert(latest_feeders(read_layer(spark, r, "feeders")), accepted, now_col="run_at")
    assert rows_of_spark(jobs.feeder_sync_stream(spark, r)) == rows_of_spark(one_shot)


def test_sync_run_logs_every_poll_and_counts_accepted_features(spark):
    r = root()
    runs = {x.poll_id: x for x in jobs.feeder_sync_run(spark, r).collect()}
    pages = read_layer(spark, r, "feeder_pages")
    verdicts = {x.poll_id: x.valid for x in feeds.poll_verdicts(feeds.parse_pages(pages)).collect()}
    for x in normalize.unsupported_geometry_polls(feeds.feature_rows(pages, feeds.ESRI)).collect():
        verdicts[x.poll_id] = False
    assert set(runs) == set(verdicts)
    counts = {x.poll_id: x.n for x in jobs.feeder_feed_normalize(spark, r).groupBy("poll_id")
              .agg(F.count("*").alias("n")).collect()}
    for p, run in runs.items():
        assert run.ok == verdicts[p]
        assert run.rows_upserted == (counts.get(p, 0) if run.ok else 0)


def _dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    t = 0.0 if den == 0 else min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / den))
    return float(np.hypot(px - (ax + t * dx), py - (ay + t * dy)))


def test_restoration_durations_against_brute_force(spark):
    r = root("sf0.01")
    got = {x.cause_category: x for x in jobs.restoration_durations(spark, r).collect()}
    rows = distinct_outages(read_layer(spark, r, "outages")).where("status = 'restored'").collect()
    groups = {}
    for o in rows:
        if o.restored_at is not None and o.restored_at >= o.started_at:
            groups.setdefault(o.cause_category, []).append((o.restored_at - o.started_at).total_seconds() / 60)
    assert set(got) == set(groups)
    for cause, vals in groups.items():
        vals.sort()
        g = got[cause]
        assert g.n == len(vals) and abs(g.mean_minutes - sum(vals) / len(vals)) < 1e-6
        below = sum(v < g.median_minutes for v in vals) / len(vals)
        at_or_below = sum(v <= g.median_minutes for v in vals) / len(vals)
        assert below - 0.01 <= 0.5 <= at_or_below + 0.01


def test_outage_stream_with_split_late_pages_and_a_restart(spark, tmp_path):
    """Pages of one poll land in different files, out of poll order, across two runs of the stream."""
    from feederlake.session import run_dir
    from feederlake.streaming import sync_stream
    r = root("sf0.001")
    pages = read_layer(spark, r, "outage_pages")
    landing = tmp_path / "landing"
    part = (F.col("poll_id") + F.col("page_offset") / 1000) % 3
    for k in (2, 0):
        pages.where(part == k).coalesce(1).write.parquet(str(landing / f"batch{k}"))
    work = run_dir(spark, "stream_test")
    outages, feeders = read_layer(spark, r, "outages"), read_layer(spark, r, "feeders")

    def run():
        job = sync_stream.outage_stream_job(spark, work, f"{work}/public", outages, feeders)
        stream = (spark.readStream.schema(pages.schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(str(landing)))
        sync_stream.run_sync_stream(spark, job, stream, f"{work}/checkpoint")
        return job

    run()
    pages.where(part == 1).coalesce(1).write.parquet(str(landing / "batch1"))
    job = run()
    accepted = normalize.accepted_outages(normalize.outage_feed_triage(feeds.feature_rows(pages, feeds.GEOJSON)),
                                          keep_run_at=True)
    one_shot = merge.outage_upsert(distinct_outages(outages), accepted, now_col="run_at")
    got = merge.outage_state_flat(job.state.read(job.state.current()[1]))
    assert rows_of_spark(got) == rows_of_spark(one_shot)
