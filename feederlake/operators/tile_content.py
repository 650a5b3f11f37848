"""What the public map's tiles show: features cut to their tile, in its own coordinates, with their properties.

A line is cut segment by segment, in projected coordinates, where a segment stays straight. For every tile whose
square it meets, edges included, a segment gives the stretch inside. Stretches that follow one another without a gap
make up one piece of the line. No task ever holds more than the stretches of one line in one tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake.functions.geometry import tile_units_x, tile_units_y
from feederlake.operators.tiles import line_tiles, point_tiles
from feederlake.schemas import PUBLIC_LAYERS, TILE_ZOOMS

#: Units along the edge of a tile.
EXTENT = 4096
#: Where rounding parts the two bounds of a stretch by less than this, the segment touches the tile's corner.
ROUNDING = 1e-9
ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def properties(layer: DataFrame, name: str) -> Column:
    """All public columns but the geometry, as JSON."""
    columns = [F.date_format(c, ISO).alias(c) if layer.schema[c].dataType.typeName() == "timestamp" else F.col(c)
               for c in PUBLIC_LAYERS[name] if c != "geom"]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("properties")


def position(units: Column) -> Column:
    """A place in tile units that lies on the map."""
    return F.least(F.greatest(units, F.lit(0.0)), F.pow(F.lit(2.0), F.col("z")))


def inside(start: Column, step: Column, tile: Column) -> tuple[Column, Column]:
    """The part of a segment, as shares of its length, whose coordinate lies between a tile's edges."""
    a, b = (tile - start) / F.nullif(step, F.lit(0.0)), (tile + 1 - start) / F.nullif(step, F.lit(0.0))
    return F.coalesce(F.greatest(F.least(a, b), F.lit(0.0)), F.lit(0.0)), F.coalesce(F.least(F.greatest(a, b), F.lit(1.0)), F.lit(1.0))


def tiles_between(a: Column, b: Column) -> Column:
    """Tiles that touch the range between two coordinates, edges included."""
    last = F.pow(F.lit(2.0), F.col("z")).cast("long") - 1
    return F.sequence(F.greatest(F.ceil(F.least(a, b)) - 1, F.lit(0)), F.least(F.floor(F.greatest(a, b)), last))


def line_stretches(lines: DataFrame, key: str, zooms=TILE_ZOOMS) -> DataFrame:
    """key, z, x, y, segment number and the shares t0 and t1 of the segment between which it is inside the tile."""
    g = F.col("geom")
    ends = F.when(F.size(g) == 1, F.array(F.struct(F.get(g, 0).alias("a"), F.get(g, 0).alias("b")))).otherwise(
        F.zip_with(F.slice(g, 1, F.greatest(F.size(g) - 1, F.lit(1))), F.slice(g, 2, F.greatest(F.size(g) - 1, F.lit(1))),
                   lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    segments = (lines.where(F.size(g) >= 1).select(key, F.posexplode(ends).alias("segment", "s"))
                .withColumn("z", F.explode(F.array(*[F.lit(int(z)) for z in zooms]))))
    z = F.col("z")
    placed = segments.select(key, "z", "segment", *[
        position(units(F.col(f"s.{end}.{axis}"), z)).alias(f"{axis}{k}")
        for k, end in enumerate("ab") for axis, units in (("x", tile_units_x), ("y", tile_units_y))])
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    columns = placed.withColumn("x", F.explode(tiles_between(F.col("x0"), F.col("x1"))))
    left, right = inside(F.col("x0"), dx, F.col("x"))
    rows = columns.withColumns({"left": left, "right": right}).withColumn(
        "y", F.explode(tiles_between(F.col("y0") + dy * F.col("left"), F.col("y0") + dy * F.col("right"))))
    low, high = inside(F.col("y0"), dy, F.col("y"))
    t0, t1 = F.greatest("left", low), F.least("right", high)
    return rows.withColumns({"t0": t0, "t1": t1}).where(F.col("t0") <= F.col("t1") + ROUNDING).withColumn("t1", F.greatest("t0", "t1"))


def line_parts(lines: DataFrame, key: str, zooms=TILE_ZOOMS) -> DataFrame:
    """key, z, x, y and `parts`: the pieces of the line inside each tile that it meets, in line order."""
    tile = [key, "z", "x", "y"]
    along = Window.partitionBy(*tile).orderBy("segment")
    goes_on = (F.lag("segment").over(along) == F.col("segment") - 1) & (F.lag("t1").over(along) == 1) & (F.col("t0") == 0)
    at = lambda t: F.struct(*[((F.col(f"{c}0") + (F.col(f"{c}1") - F.col(f"{c}0")) * F.col(t) - F.col(c)) * EXTENT).alias(c) for c in "xy"])
    pieces = (line_stretches(lines, key, zooms).withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("piece", F.sum("opens").over(along))
              .groupBy(*tile, "piece").agg(F.min_by(at("t0"), "segment").alias("first"),
                                           F.sort_array(F.collect_list(F.struct("segment", at("t1").alias("p")))).alias("ends")))
    points = F.concat(F.array("first"), F.col("ends.p"))
    fresh = pieces.withColumn("points", points).select(*tile, "piece", F.filter(
        "points", lambda p, k: (k == 0) | (p != F.get("points", k - 1))).alias("points"))
    return fresh.groupBy(*tile).agg(F.sort_array(F.collect_list(F.struct("piece", "points"))).alias("pieces")).select(
        key, F.col("z").cast("int"), F.col("x").cast("int"), F.col("y").cast("int"), F.col("pieces.points").alias("parts"))


def tile_content(outages_public: DataFrame, feeders_public: DataFrame, zooms=TILE_ZOOMS) -> DataFrame:
    """layer, z, x, y, feature_id, px and py (outages), parts (feeders) and properties: a row per feature and tile."""
    parts = "array<array<struct<x: double, y: double>>>"
    z = F.col("z")
    within = lambda units, tile: (position(units) - F.col(tile)) * EXTENT
    points = point_tiles(outages_public.withColumn("properties", properties(outages_public, "outages_public")), "outage_id", zooms,
                         carry=("geom", "properties"))
    points = points.select(
        F.lit("outages_public").alias("layer"), "z", "x", "y", F.col("outage_id").alias("feature_id"),
        within(tile_units_x(F.col("geom.x"), z), "x").alias("px"), within(tile_units_y(F.col("geom.y"), z), "y").alias("py"),
        F.lit(None).cast(parts).alias("parts"), "properties")
    lines = (line_tiles(feeders_public, "feeder_id", zooms).join(line_parts(feeders_public, "feeder_id", zooms), ["feeder_id", "z", "x", "y"])
             .join(feeders_public.select("feeder_id", properties(feeders_public, "feeders_public")), "feeder_id"))
    return points.unionByName(lines.select(
        F.lit("feeders_public").alias("layer"), "z", "x", "y", F.col("feeder_id").alias("feature_id"), F.lit(None).cast("double").alias("px"),
        F.lit(None).cast("double").alias("py"), "parts", "properties"))
