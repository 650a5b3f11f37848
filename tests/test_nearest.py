"""Nearest feeders of outages without one, against a search over all pairs."""

import datetime as dt
import math
import random

import pytest

from feederlake import schemas
from feederlake.operators import nearest
from feederlake.plans import jobs
from feederlake.sources.layers import distinct_outages, latest_feeders, read_layer
from tests.conftest import data_dir


NOW = dt.datetime(2026, 11, 30, 12)


def usable(p):
    return p is not None and None not in (p.x, p.y) and abs(p.x) <= 180 and abs(p.y) <= 90


def apart(p, a, b):
    dx, dy = b.x - a.x, b.y - a.y
    square = dx * dx + dy * dy
    t = min(1, max(0, ((p.x - a.x) * dx + (p.y - a.y) * dy) / square)) if square else 0
    return math.hypot(p.x - a.x - t * dx, p.y - a.y - t * dy)


def all_pairs(outages, feeders):
    lines = {f.feeder_id: f.geom for f in feeders if f.geom and all(map(usable, f.geom))}
    known, want = {f.feeder_id for f in feeders}, {}
    for o in outages:
        if o.feeder_id in known and o.feeder_id is not None:
            continue
        want[o.outage_id] = (o.feeder_id, None, None)
        if usable(o.geom) and lines:
            at = {k: min(apart(o.geom, a, b) for a, b in zip(g, g[1:] or g, strict=False)) for k, g in lines.items()}
            least = min(at.values())
            want[o.outage_id] = (o.feeder_id, min(k for k, d in at.items() if d <= least + 1e-9), 0 if least < 1e-9 else least)
    return want


def same(got, want):
    assert len(got) == len(want)
    for r in got:
        stored, feeder, distance = want[r.outage_id]
        assert (r.stored_feeder_id, r.nearest_feeder_id) == (stored, feeder)
        assert r.distance == (distance if distance is None else pytest.approx(distance, abs=1e-12))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_outages(spark, scale):
    root = data_dir(scale)
    outages, feeders = (read_layer(spark, root, n) for n in ("outages", "feeders"))
    want = all_pairs(distinct_outages(outages).collect(), latest_feeders(feeders).collect())
    assert want
    same(jobs.orphan_outage_feeders(spark, root).collect(), want)


def test_far_points_long_lines_and_ties(spark):
    rng = random.Random(6)
    spot = lambda w: (rng.uniform(-w, w), rng.uniform(-w / 2, w / 2))
    lines = [[spot(170) for _ in range(rng.randint(1, 3))] for _ in range(20)]
    lines += [[(10 + x / 100, 20 + y / 100) for x, y in (spot(1), spot(1))] for _ in range(200)]
    lines += [[(180.0, 1.0), (180.0, 5.0)], [(0.0, 0.0), (1.0, 0.0)], [(0.0, 0.0), (0.0, 1.0)], [(1e6, 4e6), (1e6, 5e6)], [], [(5.0, math.nan)]]
    points = [spot(179) for _ in range(60)] + [(10 + x / 50, 20 + y / 50) for x, y in (spot(1) for _ in range(60))]
    points += [(0.5, 0.5), (-0.0, 0.0), (0.5, 0.0), (180.0, 90.0), (-180.0, -90.0), (1e6, 4e6), (math.nan, 1.0)]
    feeders = spark.createDataFrame([(f"F{k:03d}", None, None, None, None, NOW, g) for k, g in enumerate(lines)], schemas.FEEDERS)
    outages = spark.createDataFrame([(f"O{k}", None if k % 2 else "gone", "active", None, None, None, None, None, None, p)
                                     for k, p in enumerate(points * 2)], schemas.OUTAGES)
    same(nearest.orphan_outage_feeders(outages, feeders).collect(), all_pairs(outages.collect(), feeders.collect()))
    nothing = nearest.orphan_outage_feeders(outages, feeders.limit(0)).collect()
    assert len(nothing) == len(points) * 2 and all(r.nearest_feeder_id is None for r in nothing)
