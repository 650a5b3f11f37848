"""Results that must hold on large tables, on tables stored as folders, and for odd pages."""

import os
import time

import numpy as np
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.functions.geometry import line_bounds
from feederlake.operators.analytics import _rounded_quotient
from feederlake.operators.sequence import global_row_number
from feederlake.plans import jobs
from feederlake.session import ensure_utc, run_dir
from feederlake.sinks import spatial_layout
from feederlake.sources import feeds
from feederlake.sources.layers import latest_feeders, read_layer
from feederlake.streaming import sync_stream


def test_every_number_comes_once_in_a_large_table(spark):
    path = run_dir(spark, "test-numbers")
    rows = spark.range(0, 1_000_000, 1, 7).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("text"))
    rows.write.parquet(path)
    numbered = global_row_number(spark.read.parquet(path), [F.col("k").desc()], "n")
    got = numbered.agg(F.count_distinct("n"), F.min("n"), F.max("n"), F.count("text")).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000, 1_000_000)


def test_mean_is_rounded_once(spark):
    rows = spark.createDataFrame([(34_999_999, 10_000_000), (5, 2), (7, 2), (0, 3), (8, 3)], "s long, k long")
    assert [r[0] for r in rows.select(_rounded_quotient()).collect()] == [3, 2, 4, 0, 3]


def test_pages_are_judged_strictly(spark):
    ensure_utc(spark)
    # Page bodies made up for this test; the last two are valid.
    bodies = ['{"features":[]} xyz', '{"features":[]}{"error":1}', '{"features":[', '', '{"error":{"code":1}}',
              '{"features":[],"features":[]}', ' {"features":[]}\n']
    pages = spark.createDataFrame([(k, 0, None, b) for k, b in enumerate(bodies)], schemas.FEED_PAGES)
    got = {r.poll_id: r.problem for r in feeds.parse_pages(pages).collect()}
    assert got == dict(enumerate(["not_json"] * 4 + ["error_body", None, None]))


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    root = run_dir(spark, "test-tables")
    for name in os.listdir(sf0001):
        if name.split(".")[0] in ("outages", "feeders", "outage_pages", "sync_log", "substations"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(3).write.parquet(f"{root}/{name}")
    for job in (jobs.sync_health_stream, jobs.outage_sync_stream):
        one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (sf0001, root))
        assert one == many and one


def test_files_that_have_landed_are_merged_together(spark, sf0001):
    ensure_utc(spark)
    work = run_dir(spark, "test-stream")
    outages, feeders, pages = (read_layer(spark, sf0001, name) for name in ("outages", "feeders", "outage_pages"))
    pages.repartitionByRange(2, "poll_id").write.parquet(f"{work}/pages")  # every file completes polls of its own

    def run(name, **limit):
        job = sync_stream.outage_stream_job(spark, f"{work}/{name}", f"{work}/{name}/public", outages, feeders)
        sync_stream.run_sync_stream(spark, job, sync_stream.page_stream(spark, f"{work}/pages", **limit), f"{work}/{name}/checkpoint")
        return job.state.current()[0], sorted(map(str, job.current_table().collect()))

    together, one_by_one = run("together"), run("one-by-one", files_per_batch=1)
    assert (together[0], one_by_one[0]) == (1, 2)
    assert together[1] == one_by_one[1] != []


def test_a_small_viewport_reads_few_files(spark, sf001):
    folder = run_dir(spark, "test-viewport")
    spot = read_layer(spark, sf001, "substations").orderBy("substation_id").first().geom
    box = (spot.x - 0.02, spot.y - 0.02, spot.x + 0.02, spot.y + 0.02)
    layers = {"feeders": latest_feeders(read_layer(spark, sf001, "feeders")), "service_points": read_layer(spark, sf001, "service_points")}
    for name, layer in layers.items():
        spatial_layout.write_spatial(layer, f"{folder}/{name}", 40)
        key = layer.columns[0]
        got = spatial_layout.read_viewport(spark, f"{folder}/{name}", *box)
        assert got.columns == layer.columns and "PushedFilters: [IsNotNull(xmin)" in got._jdf.queryExecution().toString()
        x0, y0, x1, y1 = line_bounds(F.col("geom")) if name == "feeders" else [F.col("geom")[c] for c in "xyxy"]
        want = layer.where((x0 <= box[2]) & (x1 >= box[0]) & (y0 <= box[3]) & (y1 >= box[1]))
        assert sorted(r[0] for r in got.select(key).collect()) == sorted(r[0] for r in want.select(key).collect()) != []
        files = spark.read.parquet(f"{folder}/{name}").groupBy("_metadata.file_path").agg(*[F.min(c).alias(c) for c in ("xmin", "ymin")], *[F.max(c).alias(c) for c in ("xmax", "ymax")])
        read = files.where((F.col("xmin") <= box[2]) & (F.col("xmax") >= box[0]) & (F.col("ymin") <= box[3]) & (F.col("ymax") >= box[1])).count()
        assert read <= 0.4 * files.count()


def test_only_one_json_value_is_a_page(spark):
    # Made-up bodies: whole ones, and some that go on after a value or break off.
    bodies = {'{"features":[]}': None, ' {"features":[]} ': None, '{"features":[]},"x":1': "not_json", '{"features":[]},{"features":[]}': "not_json",
              '{"features":[]} x': "not_json", '{"features":[': "not_json", '{"features":[]}]': "not_json", "[1]": "not_json", '{"error":{}}': "error_body"}
    pages = spark.createDataFrame([(k, 0, None, body) for k, body in enumerate(bodies)], schemas.FEED_PAGES)
    assert [r.problem for r in feeds.parse_pages(pages).orderBy("poll_id").collect()] == list(bodies.values())


def test_a_page_is_parsed_once_for_its_verdict(spark):
    verdicts = feeds.parse_pages(spark.createDataFrame([], schemas.FEED_PAGES)).drop("v")
    assert verdicts._jdf.queryExecution().analyzed().toString().count("parse_json(") == 1


def test_pages_of_one_poll_are_dealt_over_many_tasks(spark):
    session = spark.newSession()
    ensure_utc(session)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many polls to tell that they are few
    # Pages made up for this test.
    body = '{"features":[{"properties":{"outage_id":"OUT-%d"},"geometry":null}]}'
    pages = session.createDataFrame([(1, 1000 * k, schemas.AS_OF, body % k) for k in range(40)], schemas.FEED_PAGES)
    rows = feeds.feature_rows(pages, feeds.GEOJSON).select(F.spark_partition_id().alias("task"), "seq").collect()
    assert sorted(r.seq for r in rows) == [1000 * k for k in range(40)] and len({r.task for r in rows}) > 1


def test_streamed_pages_of_one_file_are_judged_in_many_tasks(spark):
    session = spark.newSession()
    ensure_utc(session)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Pages made up for this test; the last one of the poll has not landed.
    pages = session.createDataFrame([(1, 1000 * k, schemas.AS_OF, '{"features":[{}]}') for k in range(40)], schemas.FEED_PAGES)
    work, empty = run_dir(session, "test-stream"), [session.createDataFrame([], schemas.LAYERS[t]) for t in ("outages", "feeders")]
    job = sync_stream.outage_stream_job(session, work, f"{work}/public", *empty)
    pages.coalesce(1).write.parquet(f"{work}/pages")
    job.process(session.read.parquet(f"{work}/pages"), 0)
    verdicts = session.read.parquet(job.verdict_path).select("page_offset", F.input_file_name().alias("file")).collect()
    assert len(verdicts) == 40 and len({r.file for r in verdicts}) > 1
