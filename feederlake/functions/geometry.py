"""Column expressions over point structs and line arrays.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation on point paths. Line operations use higher-order array
functions (`transform`, `aggregate`, `zip_with`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feederlake.schemas import geom_meta

# Web Mercator latitude limit, in degrees.
MERCATOR_MAX_LAT = 85.0511


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def as_point(col: Column, name: str = "geom") -> Column:
    """Tag a point column with its geometry type and SRID."""
    return col.alias(name, metadata=geom_meta("Point"))


def as_line(col: Column, name: str = "geom") -> Column:
    """Tag a line column with its geometry type and SRID."""
    return col.alias(name, metadata=geom_meta("LineString"))


def snap(v: Column, grid: float) -> Column:
    """Nearest multiple of `grid`, halves of the quotient to even; -0.0 becomes 0.0."""
    return F.rint(v / F.lit(float(grid))) * F.lit(float(grid)) + F.lit(0.0)


def snap_point(p: Column, grid: float) -> Column:
    return F.when(p.isNotNull(), point(snap(p["x"], grid), snap(p["y"], grid)))


def translate_point(p: Column, dx: float, dy: float) -> Column:
    return F.when(p.isNotNull(), point(p["x"] + F.lit(dx), p["y"] + F.lit(dy)))


def translate_line(line: Column, dx: float, dy: float) -> Column:
    return F.transform(line, lambda p: point(p["x"] + F.lit(dx), p["y"] + F.lit(dy)))


def line_xs(line: Column) -> Column:
    return F.transform(line, lambda p: p["x"])


def line_ys(line: Column) -> Column:
    return F.transform(line, lambda p: p["y"])


def line_bounds(line: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) of a line's vertices; NULL for a NULL or empty line."""
    xs, ys = line_xs(line), line_ys(line)
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def segment_lengths(line: Column) -> Column:
    """Planar length of each segment, in degrees: array of size n - 1."""
    return F.zip_with(
        F.slice(line, 1, F.greatest(F.size(line) - 1, F.lit(0))),
        F.slice(line, 2, F.greatest(F.size(line) - 1, F.lit(0))),
        lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))


def coordinate_in_range(x: Column, y: Column) -> Column:
    """True when a coordinate is a finite longitude/latitude pair."""
    finite = (~F.isnan(x)) & (~F.isnan(y)) & (F.abs(x) != F.lit(math.inf)) & (F.abs(y) != F.lit(math.inf))
    return finite & (F.abs(x) <= 180.0) & (F.abs(y) <= 90.0)


# ---------------------------------------------------------------------------
# Web Mercator tiles

def tile_units_x(lon: Column, z: Column) -> Column:
    """Longitude in tile units at zoom z (not yet floored)."""
    return (lon + F.lit(180.0)) / F.lit(360.0) * F.pow(F.lit(2.0), z)


def tile_units_y(lat: Column, z: Column) -> Column:
    """Latitude in tile units at zoom z, after clamping to the Mercator limit."""
    rad = F.radians(F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT)))
    return ((F.lit(1.0) - F.ln(F.tan(rad) + F.lit(1.0) / F.cos(rad)) / F.lit(math.pi))
            / F.lit(2.0) * F.pow(F.lit(2.0), z))


def clamp_index(v: Column, z: Column) -> Column:
    top = F.pow(F.lit(2.0), z).cast("long") - F.lit(1)
    return F.least(F.greatest(v, F.lit(0)), top).cast("int")


def tile_x(lon: Column, z: Column) -> Column:
    return clamp_index(F.floor(tile_units_x(lon, z)), z)


def tile_y(lat: Column, z: Column) -> Column:
    return clamp_index(F.floor(tile_units_y(lat, z)), z)
