"""Jobs made up of several operators, against the operators' own results and plain Python counts."""

import json
from collections import Counter

import pytest

from feederlake import schemas
from feederlake.operators import quality
from feederlake.plans import jobs
from feederlake.sources.layers import read_layer
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_dashboard_panels_agree_with_their_operators(spark):
    root, panels = data_dir("sf0.001"), {}
    for r in jobs.ops_dashboard(spark, root).collect():
        panels.setdefault(r.panel, {})[r.item] = r
    kpis = jobs.outage_kpis(spark, root).first().asDict()
    assert {k: r.value for k, r in panels["kpi"].items()} == kpis
    assert {k: r.value for k, r in panels["by_cause"].items()} == {r.cause_category: r.n for r in jobs.outages_by_cause(spark, root).collect()}
    rows = {r.outage_id: f"{r.title}\n{r.body}" for r in jobs.crew_row_format(spark, root).collect()}
    assert {k: r.text for k, r in panels["crew_list"].items()} == rows


@pytest.mark.parametrize(("table", "key", "job", "names"), [
    ("outage_pages", "properties", jobs.outage_feed_drift, (quality.OUTAGE_FEED_EXPECTED, quality.OUTAGE_FEED_FALLBACK)),
    ("feeder_pages", "attributes", jobs.feeder_feed_drift, (quality.FEEDER_FEED_EXPECTED, quality.FEEDER_FEED_FALLBACK))])
def test_feed_drift_counts_every_field(spark, table, key, job, names):
    root, seen = data_dir("odd"), Counter()
    for body in {(r.poll_id, r.page_offset): r.body for r in read_layer(spark, root, table).collect()}.values():
        try:
            page = json.loads(body)
        except ValueError:
            continue
        for feature in page.get("features", []) if isinstance(page, dict) and "error" not in page else []:
            seen.update((feature.get(key) or {}).keys())
    got, roles = Counter(), {}
    for r in job(spark, root).collect():
        got[r.field] += r.n
        roles[r.field] = r.role
    assert +got == seen
    assert all(role == ("expected" if f in names[0] else "fallback" if f in names[1] else "unexpected") for f, role in roles.items())


def test_publication_and_tiles(spark):
    root = data_dir("sf0.001")
    want = {"outages_public": jobs.outages_public(spark, root).count(), "feeders_public": jobs.feeders_public(spark, root).count()}
    assert {r.layer: (r.rows, r.published) for r in jobs.public_publish(spark, root).collect()} == {k: (n, True) for k, n in want.items()}
    tiles = jobs.tile_build(spark, root)
    points = tiles.where("layer = 'outages_public'").select("feature_id", "z", "x", "y")
    assert rows_of_spark(points) == rows_of_spark(jobs.outage_tiles(spark, root))
    assert {r.z for r in tiles.where("layer = 'feeders_public'").select("z").distinct().collect()} == set(schemas.TILE_ZOOMS)
