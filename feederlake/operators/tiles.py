"""Web Mercator tile assignment for points and lines, zoom 7 to 16.

Tile of a point at zoom z: x = floor((lon + 180) / 360 * 2^z),
y = floor((1 - ln(tan(lat) + 1 / cos(lat)) / pi) / 2 * 2^z), latitude
clamped to ±85.0511° first and both indices clamped to [0, 2^z - 1].

Lines are tiled per segment, never per line envelope: a segment is straight
in projected coordinates, so in tile units it is a straight segment too. For
each integer column it crosses, the exact range of rows it covers inside that
column follows from the segment's equation, giving exactly the half-open
tiles [x, x+1) × [y, y+1) that contain one of its points. Everything is
built-in expressions and `explode`, with one row per (feature, tile): a tile
is never collected into one row, so a dense downtown tile costs no more
than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.functions.geometry import tile_units_x, tile_units_y, tile_x, tile_y
from feederlake.schemas import TILE_ZOOMS


def _zooms(zooms) -> Column:
    return F.explode(F.array(*[F.lit(int(z)) for z in zooms])).alias("z")


def point_tiles(points: DataFrame, key: str, zooms=TILE_ZOOMS, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per point and zoom: key, z, x, y (and any `carry` columns)."""
    base = points.where(F.col("geom").isNotNull()).select(key, *carry, F.col("geom"), _zooms(zooms))
    z = F.col("z")
    return base.select(key, z.cast("int").alias("z"),
                       tile_x(F.col("geom.x"), z).alias("x"), tile_y(F.col("geom.y"), z).alias("y"), *carry)


def _clamp_unit(v: Column, z: Column) -> Column:
    return F.least(F.greatest(v, F.lit(0.0)), F.pow(F.lit(2.0), z))


def line_tiles(lines: DataFrame, key: str, zooms=TILE_ZOOMS) -> DataFrame:
    """One row per (key, z, x, y) for every tile a line passes through."""
    g = F.col("geom")
    n = F.size(g)
    # Segments as vertex pairs; a one-vertex line is a zero-length segment.
    segs = F.when(n == 1, F.array(F.struct(F.get(g, 0).alias("a"), F.get(g, 0).alias("b")))).otherwise(
        F.zip_with(F.slice(g, 1, F.greatest(n - 1, F.lit(1))), F.slice(g, 2, F.greatest(n - 1, F.lit(1))),
                   lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    base = (lines.where(g.isNotNull() & (n >= 1))
            .select(key, F.explode(segs).alias("s"))
            .select(key, "s", _zooms(zooms)))
    z = F.col("z")
    proj = base.select(
        key, "z",
        _clamp_unit(tile_units_x(F.col("s.a.x"), z), z).alias("x1"),
        _clamp_unit(tile_units_y(F.col("s.a.y"), z), z).alias("y1"),
        _clamp_unit(tile_units_x(F.col("s.b.x"), z), z).alias("x2"),
        _clamp_unit(tile_units_y(F.col("s.b.y"), z), z).alias("y2"))
    # Orient each segment left to right; columns are the integer x it spans.
    swap = F.col("x2") < F.col("x1")
    o = proj.select(
        key, "z",
        F.when(swap, F.col("x2")).otherwise(F.col("x1")).alias("ax"),
        F.when(swap, F.col("y2")).otherwise(F.col("y1")).alias("ay"),
        F.when(swap, F.col("x1")).otherwise(F.col("x2")).alias("bx"),
        F.when(swap, F.col("y1")).otherwise(F.col("y2")).alias("by"))
    cols = o.select("*", F.explode(F.sequence(F.floor("ax"), F.floor("bx"))).alias("cx"))
    vertical = F.col("bx") == F.col("ax")
    slope = F.when(vertical, F.lit(0.0)).otherwise((F.col("by") - F.col("ay")) / (F.col("bx") - F.col("ax")))
    lo = F.greatest(F.col("ax"), F.col("cx").cast("double"))
    hi_open = F.col("bx") >= F.col("cx") + 1          # the piece runs to the column's open right edge
    hi = F.when(hi_open, F.col("cx") + F.lit(1.0)).otherwise(F.col("bx"))
    y_lo = F.when(vertical, F.least("ay", "by")).otherwise(F.col("ay") + (lo - F.col("ax")) * slope)
    y_hi = F.when(vertical, F.greatest("ay", "by")).otherwise(F.col("ay") + (hi - F.col("ax")) * slope)
    rising = y_hi > y_lo
    # The right end is open when it lies on the column edge: an increasing piece
    # that ends exactly on a row edge does not enter that row.
    top = F.when(hi_open & rising & (F.floor(y_hi) == y_hi), F.floor(y_hi) - 1).otherwise(
        F.floor(F.greatest(y_lo, y_hi)))
    bottom = F.floor(F.least(y_lo, y_hi))
    top = F.greatest(top, bottom)
    rows = cols.select(key, "z", F.col("cx"),
                       F.explode(F.sequence(bottom, top)).alias("cy"))
    hi_idx = F.pow(F.lit(2.0), F.col("z")).cast("long") - 1
    return rows.select(
        key, F.col("z").cast("int").alias("z"),
        F.least(F.greatest(F.col("cx"), F.lit(0)), hi_idx).cast("int").alias("x"),
        F.least(F.greatest(F.col("cy"), F.lit(0)), hi_idx).cast("int").alias("y"),
    ).dropDuplicates([key, "z", "x", "y"])


def tile_counts(public_outages: DataFrame, key: str = "outage_id") -> DataFrame:
    """Public outages per tile and zoom, and how many of them are 'over_250'.

    The band rides along with each tile row, so counting needs one shuffle
    (on the tile) and no join back to the layer.
    """
    t = point_tiles(public_outages, key, carry=("customers_band",))
    return t.groupBy("z", "x", "y").agg(
        F.count("*").cast("long").alias("n_outages"),
        F.count_if(F.col("customers_band") == "over_250").cast("long").alias("n_over_250"))


# Reference SQL (DuckDB) of the public outage points' tiles at zoom 7 to 16.
OUTAGE_TILES_SQL = """
WITH p AS (SELECT outage_id, round_even(geom.x / 2e-3, 0) * 2e-3 + 0.0 AS lon,
                  radians(least(greatest(round_even(geom.y / 2e-3, 0) * 2e-3 + 0.0, -85.0511), 85.0511)) AS lat
           FROM (SELECT DISTINCT * FROM outages) o WHERE status = 'active'),
z AS (SELECT unnest(range(7, 17)) AS z)
SELECT outage_id, z::INTEGER AS z,
       least(greatest(floor((lon + 180) / 360 * pow(2, z)), 0), pow(2, z) - 1)::INTEGER AS x,
       least(greatest(floor((1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2 * pow(2, z)), 0), pow(2, z) - 1)::INTEGER AS y
FROM p, z
"""

TILE_OUTAGE_COUNTS_SQL = f"""
WITH t AS ({OUTAGE_TILES_SQL}),
b AS (SELECT outage_id, CASE WHEN customers_affected < 250 THEN 'low' ELSE 'over_250' END AS band
      FROM (SELECT DISTINCT * FROM outages) o WHERE status = 'active')
SELECT z, x, y, count(*)::BIGINT AS n_outages, count_if(band = 'over_250')::BIGINT AS n_over_250
FROM t JOIN b USING (outage_id) GROUP BY z, x, y
"""
