"""Queries without reference SQL, checked against direct Python computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feederlake.plans import jobs
from feederlake.sources.layers import SchemaMismatch, latest_feeders, read_layer
from tests.compare import rows_of_spark


def root(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _units(lon, lat, z):
    lat = math.radians(min(max(lat, -85.0511), 85.0511))
    n = 2.0 ** z
    x = (lon + 180.0) / 360.0 * n
    y = (1.0 - math.log(math.tan(lat) + 1.0 / math.cos(lat)) / math.pi) / 2.0 * n
    return min(max(x, 0.0), n), min(max(y, 0.0), n)


def _interval(p0, d, c):
    """Parameters t in [0, 1] with c <= p0 + t d < c + 1, as (lo, lo_closed, hi, hi_closed)."""
    if d == 0:
        return (0.0, True, 1.0, True) if c <= p0 < c + 1 else None
    a, b = (c - p0) / d, (c + 1 - p0) / d
    lo, lo_c, hi, hi_c = (a, True, b, False) if d > 0 else (b, False, a, True)
    if lo < 0 or (lo == 0 and lo_c):
        lo, lo_c = 0.0, True
    if hi > 1 or (hi == 1 and hi_c):
        hi, hi_c = 1.0, True
    return lo, lo_c, hi, hi_c


def _segment_cells(a, b, z):
    """Every half-open cell that a closed segment meets, by exact interval intersection."""
    (x1, y1), (x2, y2) = a, b
    top = 2 ** z - 1
    cells = set()
    for cx in range(int(math.floor(min(x1, x2))), int(math.floor(max(x1, x2))) + 1):
        for cy in range(int(math.floor(min(y1, y2))), int(math.floor(max(y1, y2))) + 1):
            ix, iy = _interval(x1, x2 - x1, cx), _interval(y1, y2 - y1, cy)
            if ix is None or iy is None:
                continue
            lo = max((ix[0], not ix[1]), (iy[0], not iy[1]))
            hi = min((ix[2], ix[3]), (iy[2], iy[3]))
            if lo[0] < hi[0] or (lo[0] == hi[0] and not lo[1] and hi[1]):
                cells.add((min(max(cx, 0), top), min(max(cy, 0), top)))
    return cells


def test_feeder_tiles_equal_exact_cell_test(spark):
    r = root("sf0.001")
    got = set(map(tuple, rows_of_spark(jobs.feeder_tiles(spark, r))))
    want = set()
    for f in latest_feeders(read_layer(spark, r, "feeders")).collect():
        pts = [(p.x, p.y) for p in f.geom]
        for z in range(7, 17):
            proj = [_units(x, y, z) for x, y in pts]
            segs = list(zip(proj, proj[1:])) or [(proj[0], proj[0])]
            for a, b in segs:
                want |= {(f.feeder_id, z, cx, cy) for cx, cy in _segment_cells(a, b, z)}
    assert got == want


def test_points_along_lines_equal_direct_interpolation(spark):
    r = root("sf0.001")
    got = {(x[0], x[1]): (x[2], x[3]) for x in rows_of_spark(jobs.points_along_lines(spark, r))}
    for f in latest_feeders(read_layer(spark, r, "feeders")).collect():
        pts = [(p.x, p.y) for p in f.geom]
        lens = [math.hypot(b[0] - a[0], b[1] - a[1]) for a, b in zip(pts, pts[1:])]
        total = sum(lens)
        for k in range(1, 6):
            if len(pts) < 2 or total == 0:
                want = pts[0]
            else:
                target, acc = total * k / 6, 0.0
                for (a, b), s in zip(zip(pts, pts[1:]), lens):
                    if acc + s >= target:
                        t = (target - acc) / s if s > 0 else 0.0
                        want = (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
                        break
                    acc += s
            gx, gy = got[(f.feeder_id, k)]
            assert abs(gx - want[0]) < 1e-9 and abs(gy - want[1]) < 1e-9


def test_health_stream_equals_batch_health(spark):
    r = root("odd")
    assert rows_of_spark(jobs.sync_health_stream(spark, r)) == rows_of_spark(jobs.sync_health(spark, r))


def test_layer_scan_refuses_a_drifted_file(spark, tmp_path):
    df = spark.createDataFrame([("O1", 5)], "outage_id string, customers_affected string")
    df.write.parquet(str(tmp_path / "outages.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.layer_scan(spark, str(tmp_path))


@pytest.mark.parametrize("drift", [lambda df: df.drop("cause_category"),
                                   lambda df: df.withColumn("customers_affected", F.col("customers_affected").cast("string"))])
@pytest.mark.parametrize("name", ["a", "z"])
def test_layer_scan_refuses_one_drifted_file_among_many(spark, tmp_path, drift, name):
    whole = spark.read.parquet(f"{root('sf0.001')}/outages.parquet")
    folder = tmp_path / "with space" / "outages.parquet"
    whole.repartition(3).write.parquet(str(folder))
    assert jobs.layer_scan(spark, str(folder.parent)).count() == whole.count()
    drift(whole.limit(5)).coalesce(1).write.parquet(str(tmp_path / "one"))
    next((tmp_path / "one").glob("part-*")).rename(folder / f"{name}.parquet")  # sorts after or before Spark's own names
    with pytest.raises(SchemaMismatch):
        jobs.layer_scan(spark, str(folder.parent))


def test_eta_quantiles_within_rank_tolerance(spark):
    r = root("sf0.01")
    enriched = jobs.outage_enrich(spark, r).where("eta_minutes IS NOT NULL").collect()
    groups = {}
    for e in enriched:
        groups.setdefault(e.cause_category, []).append(e.eta_minutes)
    got = {x.cause_category: x for x in jobs.eta_quantiles(spark, r).collect()}
    assert set(got) == set(groups)
    for cause, vals in groups.items():
        g = got[cause]
        assert g.n == len(vals)
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            assert v in vals
            below = sum(x < v for x in vals) / len(vals)
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_feed_distinct_keys_within_two_percent(spark):
    r = root("sf0.1")
    exact = {}
    for x in jobs.outage_feed_normalize(spark, r).select("poll_id", "outage_id").collect():
        exact.setdefault(x.poll_id, []).append(x.outage_id)
    got = {x.poll_id: x for x in jobs.feed_distinct_keys(spark, r).collect()}
    assert set(got) == set(exact)
    for poll, ids in exact.items():
        assert got[poll].n_features == len(ids)
        assert abs(got[poll].distinct_outages - len(set(ids))) <= 0.02 * len(set(ids))


def test_sample_rows_laws(spark):
    r = root("sf0.01")
    first = jobs.sample_rows(spark, r).collect()
    again = jobs.sample_rows(spark, r).collect()
    stored = {x.service_point_id: x for x in read_layer(spark, r, "service_points").collect()}
    assert len(first) == min(1000, len(stored))
    assert len({x.service_point_id for x in first}) == len(first)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    for x in first:
        s = stored[x.service_point_id]
        assert (x.device_id, x.account_number, x.customer_name, x.x, x.y) == (
            s.device_id, s.account_number, s.customer_name, s.geom.x, s.geom.y)


def test_outages_public_geojson_features(spark):
    import datetime as dt
    import json
    r = root("sf0.01")
    pub = {x.outage_id: x for x in jobs.outages_public(spark, r).collect()}
    got = {x.outage_id: json.loads(x.feature) for x in jobs.outages_public_geojson(spark, r).collect()}
    assert set(got) == set(pub)
    for oid, f in got.items():
        p = pub[oid]
        assert f["type"] == "Feature" and f["geometry"] == {"type": "Point", "coordinates": [p.x, p.y]}
        props = f["properties"]
        assert set(props) == {"outage_id", "status", "cause_category", "started_at", "est_restoration",
                              "customers_band"}
        assert (props["outage_id"], props["status"], props["cause_category"], props["customers_band"]) == (
            p.outage_id, p.status, p.cause_category, p.customers_band)
        for k in ("started_at", "est_restoration"):
            want = getattr(p, k)
            if want is None:
                assert props[k] is None
            else:
                assert dt.datetime.fromisoformat(props[k]).astimezone(dt.timezone.utc).replace(tzinfo=None) == want


def test_network_export_round_trips(spark):
    import json
    r = root("sf0.001")
    got = {}
    for x in jobs.network_export(spark, r).collect():
        got.setdefault((x.layer, x.feature_id), []).append(json.loads(x.feature))
    keys = {"substations": "substation_id", "feeders": "feeder_id", "devices": "device_id",
            "service_points": "service_point_id"}
    for layer, key in keys.items():
        rows = read_layer(spark, r, layer).collect()
        assert sum(len(v) for (lay, _), v in got.items() if lay == layer) == len(rows)
        for row in rows:
            feats = got[(layer, row[key])]
            f = feats[0]
            props = {c: row[c] for c in row.__fields__ if c not in ("geom", "last_edited")}
            assert f["properties"] == props
            if layer == "feeders":
                assert f["geometry"]["type"] == "LineString"
                assert f["geometry"]["coordinates"] == [[round(p.x, 9), round(p.y, 9)] for p in row.geom]
            else:
                assert f["geometry"] == {"type": "Point", "coordinates": [round(row.geom.x, 9), round(row.geom.y, 9)]}
