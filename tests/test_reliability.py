"""Outage history and vanished outages against plain Python loops over the normalized feed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feederlake.operators import normalize, reliability
from feederlake.plans import jobs
from feederlake.schemas import AS_OF
from feederlake.sources import feeds
from feederlake.sources.layers import read_layer


def triaged_rows(spark, root):
    features = feeds.feature_rows(read_layer(spark, root, "outage_pages"), feeds.GEOJSON)
    return normalize.outage_feed_triage(features).collect()


def test_history_versions(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    last = {}
    for r in sorted((r for r in triaged_rows(spark, root) if r.reason is None), key=lambda r: (r.poll_id, r.seq)):
        last[r.outage_id, r.poll_id] = r
    want = {}
    for (outage, _), r in sorted(last.items()):
        est = r.est_restoration and r.est_restoration.replace(microsecond=0)
        values = (r.status, r.cause_category, est, r.customers_affected)
        versions = want.setdefault(outage, [])
        if versions and versions[-1][1] == values:
            versions[-1][3] += 1
        else:
            versions.append([r.poll_id, values, r.run_at, 1])
    got = {}
    for r in jobs.outage_history(spark, root).orderBy("outage_id", "from_poll_id").collect():
        est = r.est_restoration and r.est_restoration.replace(microsecond=0)
        versions = got.setdefault(r.outage_id, [])
        assert not versions or ends == r.valid_from
        versions.append([r.from_poll_id, (r.status, r.cause_category, est, r.customers_affected), r.valid_from, r.n_polls])
        ends = r.valid_to
    assert got == want and max(map(len, got.values())) > 1


def test_a_value_that_returns_opens_a_version(spark):
    """Rows made up for the test: a missing poll, a repeated row in one poll and a change of microseconds only."""
    t = dt.datetime(2026, 11, 1, 12, 0, 0)
    rows = [("a", 1, 0, "active", t), ("a", 2, 0, "restored", t), ("a", 2, 5, "active", t.replace(microsecond=9)),
            ("a", 4, 0, "restored", t), ("a", 5, 0, "active", None), ("a", 6, 0, "active", None)]
    df = spark.createDataFrame([(*r, t + dt.timedelta(hours=r[1]), None, 3) for r in rows],
                               "outage_id string, poll_id long, seq long, status string, est_restoration timestamp, "
                               "run_at timestamp, cause_category string, customers_affected int")
    got = reliability.outage_history(df).orderBy("from_poll_id").collect()
    assert [(r.from_poll_id, r.status, r.n_polls) for r in got] == [(1, "active", 2), (4, "restored", 1), (5, "active", 2)]
    assert got[-1].valid_to is None


def test_vanished_outages(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    seen = {}
    for r in triaged_rows(spark, root):
        if r.outage_id is not None:
            seen[r.outage_id] = max(seen.get(r.outage_id, (0, None)), (r.poll_id, r.run_at))
    pages = read_layer(spark, root, "outage_pages")
    valid = {r.poll_id for r in feeds.poll_verdicts(feeds.parse_pages(pages)).where("valid").collect()}
    short = {r.poll_id for r in feeds.feed_page_check(pages, "outage").where("problem = 'short_page'").collect()}
    newest = max(valid - short)
    active = {r.outage_id for r in jobs.outage_upsert(spark, root).where("status = 'active'").collect()}
    want = {o: seen.get(o, (None, None)) for o in active if seen.get(o, (-1,))[0] < newest}
    found = jobs.vanished_outages(spark, root).withColumn(
        "want_hours", F.floor((F.unix_micros(F.lit(AS_OF).cast("timestamp")) - F.unix_micros("last_seen_at")) / 3.6e9)).collect()
    assert {r.outage_id: (r.last_poll_id, r.last_seen_at) for r in found} == want and len(found) == len(want)
    assert all(r.hours_unseen == r.want_hours for r in found)
