"""Sync runs that follow one another, refused publications, replayed batches and polls of odd page sizes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feederlake.session import ensure_utc
from feederlake.sources.layers import read_layer
from feederlake.streaming import sync_stream

NOW = dt.datetime(2026, 11, 30, 12)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    ensure_utc(spark)
    return {name: read_layer(spark, sf0001, name) for name in ("outages", "feeders", "outage_pages", "feeder_pages")}


def first_polls(pages, n):
    polls = sorted(r.poll_id for r in pages.select("poll_id").distinct().collect())[:n]
    return pages.where(F.col("poll_id").isin(polls))


def test_polls_are_complete_when_no_page_is_missing(spark):
    polls = {
        1: [(0, 1000), (1000, 400), (2000, 0)],             # pages a fixed distance apart, the last ones short
        2: [(0, 1000), (2000, 0)],                          # the second page is missing
        3: [(0, 500), (500, 500), (1000, 250), (1250, 0)],  # each page starts where the one before it ended
        4: [(0, 500), (1000, 250), (1250, 0)],              # the same without its second page
        5: [(0, 0)],
        6: [(1000, 0)],
        7: [(0, 1000), (1000, 20)],                         # no empty page yet
        8: [(0, 0), (1000, 0)],
    }
    rows = [(poll, at, NOW, None, n, None) for poll, pages in polls.items() for at, n in pages]
    rows += rows[:2] + [(9, 3000, NOW, "not_json", None, "page 3000")]
    got = sync_stream.decidable_polls(spark.createDataFrame(rows, sync_stream.VERDICT_SCHEMA)).collect()
    assert {r.poll_id: r.valid for r in got} == {1: True, 3: True, 5: True, 8: True, 9: False}
