"""GeoJSON output: features as JSON text and bounded FeatureCollection shards.

A layer is written as FeatureCollections of about `shard_bytes` bytes
each, one collection per line of text (feature JSON never holds a raw line
break). Features are assigned to shards by a hash of their key, and
each shard is assembled in one task, so no task or driver ever holds more
than one shard. Reading the folder back gives one row per feature again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COORD_DECIMALS = 9
#: Far below the largest JSON value that Spark parses, as shards filled by hash vary in size.
SHARD_BYTES = 16 << 20
KEEP_NULLS = {"ignoreNullFields": "false"}


def _coords(p: Column, decimals: int | None = COORD_DECIMALS) -> Column:
    if decimals is None:
        return F.array(p["x"], p["y"])
    return F.array(F.round(p["x"], decimals), F.round(p["y"], decimals))


def point_geometry(p: Column, decimals: int | None = COORD_DECIMALS) -> Column:
    """A GeoJSON Point; `decimals=None` writes the coordinates exactly as stored."""
    return F.when(p.isNotNull(), F.struct(F.lit("Point").alias("type"), _coords(p, decimals).alias("coordinates")))


def line_geometry(line: Column) -> Column:
    return F.when(line.isNotNull(), F.struct(F.lit("LineString").alias("type"),
                                             F.transform(line, lambda p: _coords(p)).alias("coordinates")))


def feature_json(properties: list[Column], geometry: Column) -> Column:
    """A GeoJSON Feature as text; NULL properties are written as null, never omitted."""
    return F.to_json(F.struct(F.lit("Feature").alias("type"), F.struct(*properties).alias("properties"),
                              geometry.alias("geometry")), KEEP_NULLS)


def layer_features(df: DataFrame, layer: str, key: str, exclude: tuple[str, ...] = ("last_edited",),
                   line: bool = False) -> DataFrame:
    """(layer, feature_id, feature) for every row of a layer."""
    props = [F.col(c) for c in df.columns if c != "geom" and c not in exclude]
    geom = line_geometry(F.col("geom")) if line else point_geometry(F.col("geom"))
    return df.select(F.lit(layer).alias("layer"), F.col(key).alias("feature_id"),
                     feature_json(props, geom).alias("feature"))


def write_feature_collections(features: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write (layer, feature_id, feature) as FeatureCollection shards, one folder per layer."""
    sizes = {r["layer"]: r["n"] for r in features.groupBy("layer").agg(F.sum(F.octet_length("feature")).alias("n")).collect()}
    shards = F.create_map(*[x for layer, n in sizes.items()
                            for x in (F.lit(layer), F.lit(max(1, math.ceil(n / shard_bytes))))])
    tagged = features.withColumn(
        "shard", F.pmod(F.xxhash64("feature_id"), F.element_at(shards, F.col("layer"))))
    collections = (tagged.groupBy("layer", "shard")
                   .agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                 F.concat_ws(",", F.collect_list("feature")), F.lit("]}")).alias("value")))
    (collections.repartition("layer", "shard").select("layer", "value")
     .write.mode("errorifexists").partitionBy("layer").text(path))


def read_feature_collections(spark: SparkSession, path: str, keys: dict[str, str]) -> DataFrame:
    """FeatureCollection files read back as (layer, feature_id, feature).

    `keys` names each layer's key property, which becomes feature_id. A shard that can't be parsed is an error.
    """
    files = spark.read.text(path)
    v = F.parse_json(F.col("value"))
    feats = files.select("layer", F.explode(F.try_variant_get(v, "$.features", "array<variant>")).alias("f"))
    key = F.lit(None).cast("string")
    for layer, k in keys.items():
        key = F.when(F.col("layer") == layer, F.try_variant_get(F.col("f"), f"$.properties.{k}", "string")) \
               .otherwise(key)
    return feats.select("layer", key.alias("feature_id"), F.to_json(F.col("f")).alias("feature"))
