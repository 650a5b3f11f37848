"""Declared schemas of the stored layers, feed pages and publications.

Geometry is stored as plain structs: a point is struct<x, y> in longitude and
latitude, a line is an array of such points. The geometry type and SRID travel
in the StructField metadata, so a reader of the written files can tell a
point column from any other struct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The instant that stands in for "now" in every job of this project.
AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

SRID = 4326

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)


def geom_meta(geometry_type: str, srid: int = SRID) -> dict:
    """Column metadata that marks a geometry column."""
    return {"geometry_type": geometry_type, "srid": srid}


def _f(name, dtype, nullable=True, meta=None):
    return T.StructField(name, dtype, nullable, meta or {})


SUBSTATIONS = T.StructType([
    _f("substation_id", T.StringType()),
    _f("name", T.StringType()),
    _f("voltage_class", T.StringType()),
    _f("geom", POINT, meta=geom_meta("Point")),
])

FEEDERS = T.StructType([
    _f("feeder_id", T.StringType()),
    _f("substation_id", T.StringType()),
    _f("voltage_class", T.StringType()),
    _f("phase", T.StringType()),
    _f("customers_served", T.IntegerType()),
    _f("last_edited", T.TimestampType()),
    _f("geom", LINE, meta=geom_meta("LineString")),
])

DEVICES = T.StructType([
    _f("device_id", T.StringType()),
    _f("feeder_id", T.StringType()),
    _f("device_type", T.StringType()),
    _f("geom", POINT, meta=geom_meta("Point")),
])

SERVICE_POINTS = T.StructType([
    _f("service_point_id", T.StringType()),
    _f("device_id", T.StringType()),
    _f("account_number", T.StringType()),
    _f("customer_name", T.StringType()),
    _f("geom", POINT, meta=geom_meta("Point")),
])

OUTAGES = T.StructType([
    _f("outage_id", T.StringType()),
    _f("feeder_id", T.StringType()),
    _f("status", T.StringType()),
    _f("cause_category", T.StringType()),
    _f("crew_notes", T.StringType()),
    _f("started_at", T.TimestampType()),
    _f("est_restoration", T.TimestampType()),
    _f("restored_at", T.TimestampType()),
    _f("customers_affected", T.IntegerType()),
    _f("geom", POINT, meta=geom_meta("Point")),
])

INTERRUPTIONS = T.StructType([
    _f("interruption_id", T.StringType()),
    _f("outage_id", T.StringType()),
    _f("customers", T.IntegerType()),
    _f("interrupted_at", T.TimestampType()),
    _f("restored_at", T.TimestampType()),
])

FEED_PAGES = T.StructType([
    _f("poll_id", T.LongType()),
    _f("page_offset", T.LongType()),
    _f("fetched_at", T.TimestampType()),
    _f("body", T.StringType()),
])

SYNC_LOG = T.StructType([
    _f("run_id", T.LongType()),
    _f("started_at", T.TimestampType()),
    _f("finished_at", T.TimestampType()),
    _f("source", T.StringType()),
    _f("rows_upserted", T.IntegerType()),
    _f("status", T.StringType()),
])

LAYERS = {
    "substations": SUBSTATIONS,
    "feeders": FEEDERS,
    "devices": DEVICES,
    "service_points": SERVICE_POINTS,
    "outages": OUTAGES,
    "interruptions": INTERRUPTIONS,
    "outage_pages": FEED_PAGES,
    "feeder_pages": FEED_PAGES,
    "sync_log": SYNC_LOG,
}

# The five stored network and outage layers, with their key (first) column.
STORED_LAYERS = {
    "substations": "substation_id",
    "feeders": "feeder_id",
    "devices": "device_id",
    "service_points": "service_point_id",
    "outages": "outage_id",
}

# Columns that must never be NULL in the stored layers (beyond the key).
REQUIRED_COLUMNS = {
    "substations": ["geom"],
    "feeders": ["last_edited", "geom"],
    "devices": ["geom"],
    "service_points": ["geom"],
    "outages": ["status", "started_at", "geom"],
}

# Foreign keys: (child layer, column, parent layer, parent key).
FOREIGN_KEYS = [
    ("feeders", "substation_id", "substations", "substation_id"),
    ("devices", "feeder_id", "feeders", "feeder_id"),
    ("service_points", "device_id", "devices", "device_id"),
    ("outages", "feeder_id", "feeders", "feeder_id"),
]

# The privacy boundary: the only public layers and the only columns each may carry.
OUTAGES_PUBLIC_COLUMNS = ["outage_id", "status", "cause_category", "started_at",
                          "est_restoration", "customers_band", "geom"]
FEEDERS_PUBLIC_COLUMNS = ["feeder_id", "voltage_class", "customers_band", "last_edited", "geom"]
PUBLIC_LAYERS = {
    "outages_public": OUTAGES_PUBLIC_COLUMNS,
    "feeders_public": FEEDERS_PUBLIC_COLUMNS,
}

PUBLIC_SCHEMAS = {
    "outages_public": T.StructType([
        *[OUTAGES[c] for c in ("outage_id", "status", "cause_category", "started_at", "est_restoration")],
        _f("customers_band", T.StringType()), OUTAGES["geom"]]),
    "feeders_public": T.StructType([
        FEEDERS["feeder_id"], FEEDERS["voltage_class"], _f("customers_band", T.StringType()), FEEDERS["last_edited"], FEEDERS["geom"]]),
}

# Band labels of the public layers, lowest first.
OUTAGE_BANDS = ["under_50", "50_250", "over_250"]
FEEDER_BANDS = ["under_500", "500_1500", "over_1500"]

# Grid of the public outage points and tolerance of the public feeder lines, in degrees.
PUBLIC_GRID = 2e-3
PUBLIC_TOLERANCE = 2e-4

# Zoom levels of the public map tiles.
TILE_ZOOMS = list(range(7, 17))
