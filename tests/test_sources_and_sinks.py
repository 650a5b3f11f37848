"""Paging of a growing feature service, and GeoJSON shards bounded by bytes."""

import json

import pytest
from pyspark.sql import functions as F

from feederlake.session import run_dir
from feederlake.sinks import geojson
from feederlake.sources.feature_service import FeatureServiceReader


class GrowingService:
    """A made-up service that answers 500 features at most and holds more of them than it first counted."""

    def fetch(self, options, params):
        if "returnCountOnly" in params:
            return json.dumps({"count": 1000})
        first = params["resultOffset"]
        last = min(2500, first + min(500, params["resultRecordCount"]))
        return json.dumps({"features": [{"id": k} for k in range(first, last)]})


def test_paging_goes_on_until_a_page_is_empty():
    for per_partition in (1, 8):
        reader = FeatureServiceReader(GrowingService(), {"pages_per_partition": per_partition, "page_size": 600})
        pages = [page for part in reader.partitions() for page in reader.read(part)]
        found = [f["id"] for page in pages for f in json.loads(page[3])["features"]]
        assert found == list(range(2500)) and json.loads(pages[-1][3])["features"] == []


def test_shards_are_bounded_by_bytes_and_read_back(spark):
    rows = spark.range(2000).select(F.lit("lines").alias("layer"), F.col("id").cast("string").alias("feature_id"))
    text = F.to_json(F.struct(F.struct("feature_id", F.repeat(F.lit("x"), 1000).alias("note")).alias("properties")))
    path = f"{run_dir(spark, 'shards')}/geojson"
    geojson.write_feature_collections(rows.withColumn("feature", text), path, shard_bytes=100_000)
    assert spark.read.text(path).agg(F.max(F.length("value"))).first()[0] < 250_000
    assert geojson.read_feature_collections(spark, path, {"lines": "feature_id"}).select("feature_id").distinct().count() == 2000


def test_an_unreadable_shard_is_an_error(spark):
    path = f"{run_dir(spark, 'shards')}/geojson"
    spark.createDataFrame([("lines", '{"features":[')], "layer string, value string").write.partitionBy("layer").text(path)
    with pytest.raises(Exception, match="MALFORMED"):
        geojson.read_feature_collections(spark, path, {"lines": "feature_id"}).collect()
