"""Queries against their DuckDB reference SQL on the sf0.001, sf0.01 and irregular tables."""

import os

import pytest
from feederlake.operators import  quality, sequence
from feederlake.plans import jobs
from feederlake.sources import feeds
from tests.compare import duck


def _parsed(rows, json_cols):
    import json
    return sorted((tuple(json.dumps(json.loads(v, parse_int=float), sort_keys=True)
                         if i in json_cols and v is not None else v
                         for i, v in enumerate(r)) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["geojson_feed_read", "esri_feed_read"])
def test_feed_readers_match_reference_sql_as_json(spark, name, scale):
    root = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    sql = feeds.GEOJSON_FEED_READ_SQL if name == "geojson_feed_read" else feeds.ESRI_FEED_READ_SQL
    got = _parsed(getattr(jobs, name)(spark, root).collect(), {4, 5})
    want = _parsed(duck(root).execute(sql).fetchall(), {4, 5})
    assert got == want
