"""Layers stored for viewport queries: near features lie in the same file, so a small box reads few of them.

Rows are ordered along a space-filling curve through the centres of their envelopes, and every row carries its
envelope in plain columns. Parquet keeps the least and greatest value of each column for every file and row group;
a filter on the envelope so skips all that lie elsewhere, for points and lines alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.geometry import line_bounds

ENVELOPE = ("xmin", "ymin", "xmax", "ymax")
#: Steps of the curve's grid along each axis, as a power of two.
BITS = 20
#: Masks that spread the bits of a number out, so that another number's bits fit between them.
SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def spread_bits(v: Column) -> Column:
    for shift, mask in SPREAD:
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def curve_place(x: Column, y: Column) -> Column:
    """Place of a coordinate along the curve; what lies outside the world counts as on its edge."""
    cell = lambda v, low, width: F.floor(F.least(F.greatest((v - low) / width, F.lit(0.0)), F.lit(1.0)) * (2 ** BITS - 1)).cast("long")
    return spread_bits(cell(x, -180.0, 360.0)).bitwiseOR(F.shiftleft(spread_bits(cell(y, -90.0, 180.0)), 1))


def write_spatial(layer: DataFrame, path: str, files: int) -> None:
    """Writes a point or line layer along the curve, in so many files at most; rows without a geometry come first."""
    g = F.col("geom")
    bounds = line_bounds(g) if layer.schema["geom"].dataType.typeName() == "array" else (g["x"], g["y"], g["x"], g["y"])
    boxed = layer.withColumns(dict(zip(ENVELOPE, bounds, strict=True)))
    place = curve_place((F.col("xmin") + F.col("xmax")) / 2, (F.col("ymin") + F.col("ymax")) / 2)
    (boxed.withColumn("place", place).repartitionByRange(files, "place").sortWithinPartitions("place").drop("place").write.parquet(path))


def read_viewport(spark: SparkSession, path: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """The features whose envelope meets a box, edges included."""
    return spark.read.parquet(path).where(
        (F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin)).drop(*ENVELOPE)
