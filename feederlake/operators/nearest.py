"""Nearest-line search for a layer of points, without a search radius and without comparing all pairs.

Lines are cut into short pieces, and each piece is filed under the grid cell of its start. The grid has several levels,
each cell of a coarser one holding 8 x 8 of the next. A point descends from the whole world to the finest cells: on every
level it keeps the cells that may still hold its nearest piece. A cell with a piece in it is a promise: something
lies no further away than the cell's far corner. Cells whose near edge is beyond the best promise drop out, so a
point carries a handful of cells, whether it lies in a city or far from any line. Only the pieces in the last cells are
measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake.functions.geometry import coordinate_in_range
from feederlake.session import run_dir
from feederlake.sources.layers import distinct_outages, latest_feeders

#: The world is 2 ** 15 finest cells wide, of about 0.011 degrees; every level has 2 ** 3 cells on a side of the one above.
DEPTH, STEP = 15, 3
CELL = 360 / 2 ** DEPTH
#: Pieces a segment is cut into at most; those of a longer one reach further than a cell.
MOST_PIECES = 64
#: Candidates this close to the least distance count as equally near.
TIE = 1e-9
#: Levels of at most this many cells in all are sent to every task.
SMALL_LEVEL = 1 << 12


def line_pieces(lines: DataFrame, key: str) -> DataFrame:
    """The segments of all lines with usable coordinates: key, ends, and for each piece its cell and reach."""
    g = F.col("geom")
    usable = F.forall(g, lambda p: F.coalesce(coordinate_in_range(p["x"], p["y"]), F.lit(False)))
    after = F.when(F.size(g) == 1, g).otherwise(F.slice(g, 2, F.greatest(F.size(g) - 1, F.lit(1))))
    before = F.slice(g, 1, F.size(after))
    ends = F.zip_with(before, after, lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))
    segments = lines.where((F.size(g) > 0) & usable).select(key, F.inline(ends))
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    n = F.least(F.greatest(F.ceil(length / CELL), F.lit(1)), F.lit(MOST_PIECES))
    pieces = segments.withColumn("n", n).withColumn("reach", length / F.col("n")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    at = lambda a, b: F.col(a) + (F.col(b) - F.col(a)) * F.col("piece") / F.col("n")
    return pieces.select(key, "ax", "ay", "bx", "by", "reach", cell_of(at("ax", "bx")).alias("cx"), cell_of(at("ay", "by")).alias("cy"))


def cell_of(v: Column) -> Column:
    return F.least(F.floor((v + 180.0) / CELL).cast("long"), F.lit(2 ** DEPTH - 1))


def distance_to_segment(x: Column, y: Column) -> Column:
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    square = dx * dx + dy * dy
    along = F.when(square > 0, ((x - F.col("ax")) * dx + (y - F.col("ay")) * dy) / square).otherwise(0.0)
    t = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - F.col("ax") - t * dx, y - F.col("ay") - t * dy)


def nearest_lines(points: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """x, y, the key of the nearest line and its distance, for every distinct usable point (x, y).

    Of equally near lines the smallest key wins. Without any usable line there are no rows.
    """
    spark, folder = lines.sparkSession, run_dir(lines.sparkSession, "line-pieces")
    line_pieces(lines, key).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    found = (points.select("x", "y").where(coordinate_in_range(F.col("x"), F.col("y"))).distinct()
             .withColumns({"cx": F.lit(0).cast("long"), "cy": F.lit(0).cast("long")}))
    x, y, own = F.col("x"), F.col("y"), Window.partitionBy("x", "y")
    for level in range(DEPTH - STEP, -1, -STEP):
        size = CELL * 2 ** level
        inner = pieces.groupBy(F.shiftright("cx", level).alias("ix"), F.shiftright("cy", level).alias("iy")).agg(F.max("reach").alias("reach"))
        inner = inner.withColumns({"cx": F.shiftright("ix", STEP), "cy": F.shiftright("iy", STEP)})
        if 4 ** (DEPTH - level) <= SMALL_LEVEL:
            inner = F.broadcast(inner)
        left, low = F.col("ix") * size - 180.0, F.col("iy") * size - 180.0
        zero = F.lit(0.0)
        near = F.hypot(F.greatest(left - x, x - left - size, zero), F.greatest(low - y, y - low - size, zero))
        far = F.hypot(F.greatest(x - left, left + size - x), F.greatest(y - low, low + size - y))
        found = (found.join(inner, ["cx", "cy"]).withColumn("promise", F.min(far).over(own))
                 .where(near - F.col("reach") <= F.col("promise") + 10 * TIE).select("x", "y", F.col("ix").alias("cx"), F.col("iy").alias("cy")))
    measured = found.join(pieces, ["cx", "cy"]).select("x", "y", key, distance_to_segment(x, y).alias("d"))
    least = measured.withColumn("distance", F.min("d").over(own)).where(F.col("d") <= F.col("distance") + TIE)
    return least.groupBy("x", "y").agg(F.min(key).alias(key), F.min("distance").alias("distance"))


def orphan_outage_feeders(outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """The nearest feeder of every outage whose feeder is missing or unknown, and its distance in degrees.

    Both are NULL where the outage has no usable point or no feeder has a usable line.
    """
    lines = latest_feeders(feeders).select("feeder_id", "geom")
    known = feeders.select("feeder_id").distinct()
    orphans = distinct_outages(outages).select("outage_id", "feeder_id", F.col("geom.x").alias("x"), F.col("geom.y").alias("y")).join(
        known, "feeder_id", "left_anti")
    nearest = nearest_lines(orphans, lines, "feeder_id").withColumnRenamed("feeder_id", "nearest_feeder_id")
    return orphans.join(nearest, ["x", "y"], "left").select(
        "outage_id", F.col("feeder_id").alias("stored_feeder_id"), "nearest_feeder_id",
        F.when(F.col("distance") < TIE, 0.0).otherwise(F.col("distance")).alias("distance"))
