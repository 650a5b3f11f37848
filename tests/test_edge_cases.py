"""Edge cases of the operators, on small rows built here.

Feed pages, ids and notes below are made up for the tests.
"""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.operators import analytics as an
from feederlake.operators import merge, normalize, quality, redact, sequence, tiles
from feederlake.sources import feeds

T0 = dt.datetime(2026, 11, 30, 12, 0, 0)
AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0)


def outage_rows(spark, rows):
    """rows: (outage_id, feeder_id, status, customers, est_restoration, x, y)."""
    data = [(oid, fid, st, "weather", "note", T0, est, None, c, (x, y)) for oid, fid, st, c, est, x, y in rows]
    return spark.createDataFrame(data, schemas.OUTAGES)


def pages(spark, bodies, poll_id=1):
    rows = [(poll_id, 1000 * i, T0, json.dumps(b) if not isinstance(b, str) else b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def feature(props, geometry=None):
    if geometry is None:
        geometry = {"type": "Point", "coordinates": [-86.5, 39.7]}
    return {"type": "Feature", "properties": props, "geometry": geometry}


def test_outage_bands_edges_and_null(spark):
    o = outage_rows(spark, [(f"O{c}", "F1", "active", c, None, 0.0, 0.0) for c in (49, 50, 249, 250)]
                    + [("ONULL", "F1", "active", None, None, 0.0, 0.0), ("OR", "F1", "restored", 10, None, 0.0, 0.0)])
    got = {r.outage_id: r.customers_band for r in redact.outages_public(o).collect()}
    assert got == {"O49": "under_50", "O50": "50_250", "O249": "50_250", "O250": "over_250", "ONULL": "over_250"}


def test_feeder_bands(spark):
    rows = [(f"F{c}", "S", "v", "ABC", c, T0, [(0.0, 0.0), (0.001, 0.0)]) for c in (499, 500, 1499, 1500)]
    rows.append(("FNULL", "S", "v", "ABC", None, T0, [(0.0, 0.0), (0.001, 0.0)]))
    f = spark.createDataFrame(rows, schemas.FEEDERS)
    got = {r.feeder_id: r.customers_band for r in redact.feeders_public(f).collect()}
    assert got == {"F499": "under_500", "F500": "500_1500", "F1499": "500_1500", "F1500": "over_1500",
                   "FNULL": "over_1500"}


def test_severity_and_eta_rounding(spark):
    o = outage_rows(spark, [
        ("A", "F", "active", 49, AS_OF - dt.timedelta(seconds=20), 0.0, 0.0),
        ("B", "F", "active", 50, AS_OF - dt.timedelta(seconds=40), 0.0, 0.0),
        ("C", "F", "active", 250, None, 0.0, 0.0),
        ("D", "F", "active", None, AS_OF + dt.timedelta(minutes=90), 0.0, 0.0)])
    got = {r.outage_id: (r.severity, r.eta_minutes, r.overdue) for r in an.outage_enrich(o, AS_OF).collect()}
    assert got == {"A": ("Low", 0, 0), "B": ("Medium", -1, 1), "C": ("High", None, 0), "D": ("Low", 90, 0)}


def test_alias_chains_follow_python_truthiness(spark):
    body = {"type": "FeatureCollection", "features": [
        feature({"outage_id": "A", "customers_affected": 0}),
        feature({"outage_id": "B", "customers_affected": "0"}),
        feature({"outage_id": "C", "customer_affected": 0}),
        feature({"outage_id": "D", "customers_affected": None, "CUST_AFFECTED": 12}),
        feature({"outage_id": "E", "status": "RESTORED"}),
        feature({"outage_id": "F", "status": ""}),
        feature({"OBJECTID": 7}),
        feature({"feeder_id": "X"}),
        feature({"outage_id": "G", "customers_affected": "n/a"}),
        feature({"outage_id": "H", "started_at": "soon"}),
        feature({"outage_id": "I", "started_at": 1795723811011, "est_restoration": "2026-11-19T08:55:36Z"}),
        feature({"outage_id": "J"}, geometry={"type": "Point", "coordinates": ["a", 1]}),
    ]}
    rows = feeds.feature_rows(pages(spark, [body, {"type": "FeatureCollection", "features": []}]), feeds.GEOJSON)
    norm = {r.outage_id: r for r in normalize.outage_feed_normalize(rows).collect()}
    assert norm["A"].customers_affected is None
    assert norm["B"].customers_affected == 0
    assert norm["C"].customers_affected == 0
    assert norm["D"].customers_affected == 12
    assert norm["E"].status == "restored" and norm["F"].status == "active" and norm["A"].status == "active"
    assert "7" in norm
    assert norm["I"].started_at == dt.datetime(2026, 11, 26, 20, 10, 11, 11000)
    assert norm["I"].est_restoration == dt.datetime(2026, 11, 19, 8, 55, 36)
    reasons = {r.seq: r.reason for r in normalize.outage_feed_quarantine(rows).collect()}
    assert reasons == {7: "no_id", 8: "bad_count", 9: "bad_time", 11: "no_geometry"}


def test_bad_page_fails_the_whole_poll(spark):
    good = {"type": "FeatureCollection", "features": [feature({"outage_id": "A"})]}
    p = pages(spark, [good, '{"type": "FeatureCollection", "features": [', {"features": []}], poll_id=1) \
        .unionByName(pages(spark, [good, {"error": {"code": 500}}], poll_id=2)) \
        .unionByName(pages(spark, [good, {"features": []}], poll_id=3))
    assert {r.poll_id for r in feeds.geojson_feed_read(p).collect()} == {3}
    verdicts = {r.poll_id: r.valid for r in feeds.poll_verdicts(feeds.parse_pages(p)).collect()}
    assert verdicts == {1: False, 2: False, 3: True}


def test_outage_upsert_overwrites_nulls_and_keeps_insert_columns(spark):
    current = outage_rows(spark, [("K", "F1", "active", 100, None, 0.0, 0.0)])
    feed = spark.createDataFrame(
        [(1, 0, "K", "F2", "restored", None, None, None, None, None, 1.0, 1.0),
         (1, 1, "N", "F1", "active", "c", None, None, None, 10, 1.0, 1.0),
         (2, 0, "N", "F2", "active", "c", None, None, None, 20, 1.0, 1.0)],
        "poll_id long, seq long, outage_id string, feeder_id string, status string, cause_category string, "
        "crew_notes string, started_at timestamp, est_restoration timestamp, customers_affected int, "
        "x double, y double")
    got = {r.outage_id: r for r in merge.outage_upsert(current, feed, AS_OF).collect()}
    assert got["K"].feeder_id == "F1" and got["K"].crew_notes is None and got["K"].status == "restored"
    assert got["K"].restored_at is None and got["K"].started_at == T0
    assert got["N"].feeder_id == "F1" and got["N"].customers_affected == 20 and got["N"].started_at == AS_OF
    first = {r.outage_id: r for r in merge.outage_insert_new(current, feed, AS_OF).collect()}
    assert first["N"].customers_affected == 10 and first["K"].status == "active"


def test_feeder_upsert_keeps_values_against_null(spark):
    current = spark.createDataFrame([("F", "S1", "v", "ABC", 900, T0, [(0.0, 0.0), (1.0, 1.0)])], schemas.FEEDERS)
    feed = spark.createDataFrame(
        [(1, 0, "F", None, None, "AB", None, [(0.0, 0.0), (2.0, 2.0)]),
         (1, 1, "F", None, None, None, None, [(0.0, 0.0), (3.0, 3.0)])],
        "poll_id long, seq long, feeder_id string, substation_id string, voltage_class string, phase string, "
        "customers_served int, geom array<struct<x:double,y:double>>")
    r = merge.feeder_upsert(current, feed, AS_OF).collect()[0]
    assert (r.substation_id, r.phase, r.customers_served, r.last_edited) == ("S1", "AB", 900, AS_OF)
    assert r.geom[-1].x == 3.0


def test_restore_leaves_restored_rows_alone(spark):
    current = outage_rows(spark, [("A", "F", "active", 1, None, 0.0, 0.0), ("B", "F", "restored", 1, None, 0.0, 0.0)])
    ids = spark.createDataFrame([("A",), ("B",)], "outage_id string")
    got = {r.outage_id: (r.status, r.restored_at) for r in merge.outage_restore(current, ids, AS_OF).collect()}
    assert got == {"A": ("restored", AS_OF), "B": ("restored", None)}


def test_snap_points_halves_to_even_and_no_negative_zero(spark):
    o = outage_rows(spark, [("A", "F", "active", 1, None, -96.7973, 32.7768), ("B", "F", "active", 1, None, 0.001, -0.0004)])
    got = {r.outage_id: (r.geom.x, r.geom.y) for r in redact.outages_public(o).collect()}
    assert abs(got["A"][0] - -96.798) < 1e-12 and abs(got["A"][1] - 32.776) < 1e-12
    assert got["B"] == (0.0, 0.0) and str(got["B"][1]) == "0.0"


def test_point_tiles_known_example(spark):
    o = outage_rows(spark, [("A", "F", "active", 1, None, -86.52, 39.77)])
    pub = redact.outages_public(o, grid=1e-9)
    got = {r.z: (r.x, r.y) for r in tiles.point_tiles(pub, "outage_id").collect()}
    assert got[7] == (33, 48) and got[12] == (1063, 1554) and got[16] == (17017, 24865)


def test_line_tiles_cover_every_crossed_tile(spark):
    f = spark.createDataFrame([("F", "S", "v", "A", 1, T0, [(-86.9, 39.6), (-86.3, 39.95)]),
                               ("P", "S", "v", "A", 1, T0, [(-86.5, 39.7)])], schemas.FEEDERS)
    got = tiles.line_tiles(f, "feeder_id").where("z = 12").collect()
    cells = {(r.x, r.y) for r in got if r.feeder_id == "F"}
    xs = [r[0] for r in cells]
    assert min(xs) == int((-86.9 + 180) / 360 * 4096) and max(xs) == int((-86.3 + 180) / 360 * 4096)
    assert len({r for r in got if r.feeder_id == "P"}) == 1


def test_esri_geometry_classes(spark):
    geoms = [{"x": 1, "y": 2}, {"paths": [[[0, 0], [1, 1]]]}, {"paths": [[[0, 0], [1, 1]], [[2, 2], [3, 3]]]},
             {"paths": []}, {"rings": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}, None, {"points": [[0, 0]]}]
    body = {"features": [{"attributes": {"feeder_id": str(i)}, "geometry": g} for i, g in enumerate(geoms)]}
    rows = feeds.feature_rows(pages(spark, [body, {"features": []}]), feeds.ESRI)
    got = [r.geom_type for r in normalize.esri_geometry_convert(rows).orderBy("seq").collect()]
    assert got == ["Point", "LineString", "MultiLineString", "MultiLineString", "Polygon", None, "error"]


def test_sequence_ids_never_truncate(spark):
    ids = spark.createDataFrame([(f"S{i:05d}",) for i in range(1, 1201)], "service_point_id string")
    got = {r.service_point_id: r.new_id for r in sequence.sequence_ids(ids, "SUB", 3).collect()}
    assert got["S01000"] == "SUB1000" and got["S00001"] == "SUB001" and len(set(got.values())) == 1200


def test_boundary_audit_catches_planted_leaks(spark):
    o = outage_rows(spark, [("A", "F", "active", 1, None, -86.5, 39.7)])
    pub = redact.outages_public(o)
    leak = pub.withColumn("crew_notes", F.lit("x"))
    off = pub.withColumn("geom", F.struct(F.lit(-86.5001).alias("x"), F.lit(39.7).alias("y")))
    feeders = redact.feeders_public(spark.createDataFrame([("F", "S", "v", "A", 1, T0, [(0.0, 0.0), (1.0, 1.0)])],
                                                          schemas.FEEDERS))

    def counts(published):
        return {(r.layer, r.rule): r.violations for r in quality.boundary_audit(published).collect()}
    assert all(v == 0 for v in counts({"outages_public": pub, "feeders_public": feeders}).values())
    assert counts({"outages_public": leak, "feeders_public": feeders})[("outages_public", "columns")] == 1
    assert counts({"outages_public": off, "feeders_public": feeders})[("outages_public", "off_grid")] == 1
    third = counts({"outages_public": pub, "feeders_public": feeders, "crews": pub})
    assert third[("publication", "extra_layer")] == 1
