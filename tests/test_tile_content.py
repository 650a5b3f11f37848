"""Features cut to their tiles, against clipping every segment to every tile in plain Python."""

import json
import math

import pytest

from feederlake import schemas
from feederlake.operators.tile_content import tile_content
from feederlake.operators.tiles import line_tiles, point_tiles
from feederlake.plans import jobs
from tests.conftest import data_dir


def units(lon, lat, z):
    lat = math.radians(min(max(lat, -85.0511), 85.0511))
    place = (lon + 180) / 360, (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2
    return [min(max(v, 0), 1) * 2 ** z for v in place]


def clipped(line, z, x, y):
    """The pieces of a line inside the closed square of a tile."""
    points, pieces, open_ = [units(*p, z) for p in line], [], False
    for a, b in zip(points, points[1:] or points, strict=False):
        low, high = 0.0, 1.0
        for start, end, edge in zip(a, b, (x, y), strict=True):
            if start == end:
                low, high = (low, high) if edge <= start <= edge + 1 else (1.0, 0.0)
            else:
                s, t = sorted(((edge - start) / (end - start), (edge + 1 - start) / (end - start)))
                low, high = max(low, s), min(high, t)
        if low <= high:
            s, t = ([(u + (v - u) * at - e) * 4096 for u, v, e in zip(a, b, (x, y), strict=True)] for at in (low, high))
            if not (open_ and low == 0):
                pieces.append([s])
            if t != pieces[-1][-1]:
                pieces[-1].append(t)
        open_ = low <= high and high == 1
    return pieces


LINES = {
    "through": [(-86.9, 39.2), (-86.2, 39.9), (-86.9, 40.1), (-86.2, 40.1)],
    "in and out": [(-86.5 + (k % 2) * 0.01, 39.7 + k * 0.001) for k in range(60)],
    "along an edge": [(0.0, 0.0), (0.0, 0.02), (0.001, 0.02), (0.0, 0.0)],
    "point": [(10.0, 10.0)], "still": [(10.0, 10.0), (10.0, 10.0)], "off the map": [(179.99, 85.0), (179.99, 89.0)],
}


def test_lines_are_cut_at_tile_edges(spark):
    rows = [(key, None, "under_500", None, line) for key, line in LINES.items()]
    feeders = spark.createDataFrame(rows, schemas.PUBLIC_SCHEMAS["feeders_public"])
    outages = spark.createDataFrame([("O", "active", None, None, None, "over_250", (-86.52, 39.77))], schemas.PUBLIC_SCHEMAS["outages_public"])
    zooms = [7, 12, 15]
    got = tile_content(outages, feeders, zooms).collect()
    lines = {(r.feature_id, r.z, r.x, r.y): r for r in got if r.layer == "feeders_public"}
    assert set(lines) == {tuple(r) for r in line_tiles(feeders, "feeder_id", zooms).collect()}
    for (key, z, x, y), r in lines.items():
        want = clipped(LINES[key], z, x, y)
        assert [len(piece) for piece in r.parts] == [len(piece) for piece in want]
        for piece, other in zip(r.parts, want, strict=True):
            assert [v for p in piece for v in p] == pytest.approx([v for p in other for v in p], abs=1e-6)
        assert json.loads(r.properties) == {"feeder_id": key, "voltage_class": None, "customers_band": "under_500", "last_edited": None}
    points = [r for r in got if r.layer == "outages_public"]
    assert {(r.feature_id, r.z, r.x, r.y) for r in points} == {tuple(r) for r in point_tiles(outages, "outage_id", zooms).collect()}
    for r in points:
        assert [r.px, r.py] == pytest.approx([(v - e) * 4096 for v, e in zip(units(-86.52, 39.77, r.z), (r.x, r.y), strict=True)]) and r.parts is None


def test_every_zoom_shows_the_whole_lines(spark):
    """Over all tiles of a zoom, the pieces of a feeder are as long as its line."""
    length = {}
    rows = jobs.tile_content(spark, data_dir("sf0.001")).where("layer = 'feeders_public'").collect()
    for r in rows:
        assert r.parts and all(-1e-6 <= v <= 4096 + 1e-6 for piece in r.parts for p in piece for v in p)
        length.setdefault(r.feature_id, {}).setdefault(r.z, []).append(sum(math.dist(a, b) for piece in r.parts for a, b in zip(piece, piece[1:], strict=False)))
    assert len(length) > 10
    for by_zoom in length.values():
        assert set(by_zoom) == set(schemas.TILE_ZOOMS)
        whole = {z: math.fsum(parts) / 2 ** z for z, parts in by_zoom.items()}
        assert all(w == pytest.approx(whole[7], rel=1e-6, abs=1e-9) for w in whole.values())
