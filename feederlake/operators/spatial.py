"""Spatial transforms of whole layers: points, lines, snapping and viewports.

Each is a narrow projection built from struct arithmetic and higher-order
array functions, so it runs inside the scan's stage with no shuffle, and
each reattaches the geometry metadata that struct rewrites drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.geometry import (
    as_line, as_point, line_bounds, point, segment_lengths, snap, translate_line)
from feederlake.sources.layers import distinct_outages, latest_feeders


#: Far above the rounding of a snapped coordinate and far below the grid.
EDGE = 1e-9


def make_points(df: DataFrame, lon: str, lat: str, keep: list[str]) -> DataFrame:
    """A coordinate table as a typed point layer; a NULL coordinate gives a NULL point."""
    geom = F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(), point(F.col(lon), F.col(lat)))
    return df.select(*keep, as_point(geom))


def radial_lines(points: DataFrame, key: str, dx: float, dy: float) -> DataFrame:
    """A two-vertex line from each point to its copy shifted by (dx, dy)."""
    g = F.col("geom")
    line = F.when(g.isNotNull(), F.array(point(g["x"], g["y"]), point(g["x"] + F.lit(dx), g["y"] + F.lit(dy))))
    return points.select(key, as_line(line))


def translate_layer(lines: DataFrame, key: str, dx: float, dy: float) -> DataFrame:
    """Every vertex shifted by (dx, dy), order and count kept."""
    return lines.select(key, as_line(translate_line(F.col("geom"), dx, dy)))


def points_along_lines(lines: DataFrame, key: str, n: int) -> DataFrame:
    """`n` points per line at fractions k / (n + 1) of its planar length.

    One walk along the line per point adds up segment lengths; the segment
    holding the target distance is the first whose end reaches it, and the
    point is interpolated linearly within it. A zero-length or one-vertex line
    gives its first vertex for every k.
    """
    g = F.col("geom")
    lens = segment_lengths(g)
    total = F.aggregate(lens, F.lit(0.0), lambda a, b: a + b)
    base = lines.select(key, g.alias("g"), lens.alias("lens"), total.alias("total"),
                        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
    target = F.col("total") * F.col("k") / F.lit(n + 1)

    def state(segment, start, end):
        return F.struct(segment.alias("segment"), start.alias("start"), end.alias("end"))

    # The 1-based segment that the walk stops in, and the distances at which it starts and ends.
    walk = F.aggregate(F.col("lens"), state(F.lit(0), F.lit(0.0), F.lit(0.0)), lambda at, length: F.when(
        (at["segment"] > 0) & (at["end"] >= target), at).otherwise(state(at["segment"] + 1, at["end"], at["end"] + length)))
    base = base.withColumn("at", walk)
    seg = F.greatest(F.col("at.segment"), F.lit(1))
    seg_len = F.try_element_at(F.col("lens"), seg)
    a, b = F.try_element_at(F.col("g"), seg), F.try_element_at(F.col("g"), seg + 1)
    t = F.when(seg_len > 0, (target - F.col("at.start")) / seg_len).otherwise(F.lit(0.0))
    first = F.try_element_at(F.col("g"), F.lit(1))
    degenerate = (F.size(F.col("g")) < 2) | (F.col("total") <= 0)
    x = F.when(degenerate, first["x"]).otherwise(a["x"] + t * (b["x"] - a["x"]))
    y = F.when(degenerate, first["y"]).otherwise(a["y"] + t * (b["y"] - a["y"]))
    return base.select(key, F.col("k").cast("int"), x.alias("x"), y.alias("y"))


def feeder_assets(feeders: DataFrame, n: int = 5) -> DataFrame:
    return points_along_lines(latest_feeders(feeders), "feeder_id", n)


def snap_points(points: DataFrame, key: str, grid: float) -> DataFrame:
    """Each point moved to the nearest node of a grid anchored at 0,0; rows stay separate."""
    g = F.col("geom")
    return points.select(key, snap(g["x"], grid).alias("x"), snap(g["y"], grid).alias("y"))


def snap_outages(outages: DataFrame, grid: float = 2e-3) -> DataFrame:
    return snap_points(distinct_outages(outages), "outage_id", grid)


def bbox_filter(outages_pub: DataFrame, feeders_pub: DataFrame,
                xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Public features whose envelope meets a viewport, edges included.

    Point filters are plain comparisons on `geom.x` / `geom.y`, which reach the
    Parquet scan as pushed filters when the layer is read from storage. A snapped
    coordinate is a rounded product, which may lie just outside the edge it belongs to.
    """
    g = F.col("geom")
    pts = (outages_pub.where(g["x"].between(xmin - EDGE, xmax + EDGE) & g["y"].between(ymin - EDGE, ymax + EDGE))
           .select(F.lit("outages_public").alias("layer"), F.col("outage_id").alias("feature_id")))
    lx0, ly0, lx1, ly1 = line_bounds(g)
    lines = (feeders_pub.where((lx0 <= xmax) & (lx1 >= xmin) & (ly0 <= ymax) & (ly1 >= ymin))
             .select(F.lit("feeders_public").alias("layer"), F.col("feeder_id").alias("feature_id")))
    return pts.unionByName(lines)


# Reference SQL (DuckDB) of the simple layer transforms.
_LATEST_FEEDERS_SQL = ("(SELECT * FROM feeders QUALIFY row_number() OVER "
                       "(PARTITION BY feeder_id ORDER BY last_edited DESC) = 1)")

SNAP_POINTS_SQL = """
SELECT outage_id, round_even(geom.x / 2e-3, 0) * 2e-3 + 0.0 AS x, round_even(geom.y / 2e-3, 0) * 2e-3 + 0.0 AS y
FROM (SELECT DISTINCT * FROM outages) o
"""

TRANSLATE_LAYER_SQL = f"""
SELECT feeder_id, list_transform(geom, lambda p: {{'x': p.x + 0.00005, 'y': p.y - 0.00005}}) AS geom
FROM {_LATEST_FEEDERS_SQL} f
"""

RADIAL_LINES_SQL = """
SELECT substation_id, [{'x': geom.x, 'y': geom.y}, {'x': geom.x + 0.025, 'y': geom.y - 0.0125}] AS geom
FROM substations
"""

MAKE_POINTS_SQL = """
SELECT service_point_id, CASE WHEN geom.x IS NULL OR geom.y IS NULL THEN NULL
       ELSE {'x': geom.x, 'y': geom.y} END AS geom
FROM service_points
"""

BBOX_FILTER_SQL = f"""
SELECT 'outages_public' AS layer, outage_id AS feature_id FROM (SELECT DISTINCT * FROM outages) o
WHERE status = 'active'
  AND round_even(geom.x / 2e-3, 0) * 2e-3 BETWEEN -86.60 - 1e-9 AND -86.40 + 1e-9
  AND round_even(geom.y / 2e-3, 0) * 2e-3 BETWEEN 39.70 - 1e-9 AND 39.85 + 1e-9
UNION ALL
SELECT 'feeders_public', feeder_id FROM {_LATEST_FEEDERS_SQL} f
WHERE list_min(list_transform(geom, lambda p: p.x)) <= -86.40 AND list_max(list_transform(geom, lambda p: p.x)) >= -86.60
  AND list_min(list_transform(geom, lambda p: p.y)) <= 39.85 AND list_max(list_transform(geom, lambda p: p.y)) >= 39.70
"""
