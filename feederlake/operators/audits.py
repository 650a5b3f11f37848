"""Audits across tables: what the public map gives away, and whether the sync log tells the truth.

Both results are internal. Private objects are reduced to one row per grid node, and pages to one row per poll,
before anything is joined, so a node or a poll with many rows costs no more than another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.operators.normalize import unsupported_geometry_polls
from feederlake.schemas import PUBLIC_GRID
from feederlake.sources import feeds


def _finite(*values: Column) -> Column:
    """Whether all values are numbers; a comparison takes NaN for larger than infinity."""
    return reduce(lambda a, b: a & b, (F.abs(v) < float("inf") for v in values))


def privacy_exposure(outages_public: DataFrame, feeders: DataFrame, service_points: DataFrame, substations: DataFrame,
                     devices: DataFrame, grid: float = PUBLIC_GRID) -> DataFrame:
    """Private objects that a published feature pins down: layer, feature_id, exposes, exposed_id.

    An outage gives away a premise that is alone on the outage's grid node. A line gives away the substations
    and devices that lie exactly on its ends, which are published unchanged. `feeders` has each feeder once.
    """
    node = lambda df: [F.rint(df["geom"][c] / grid).alias(c) for c in ("x", "y")]
    alone = (service_points.where(_finite(F.col("geom.x"), F.col("geom.y"))).select("service_point_id", *node(service_points))
             .groupBy("x", "y").agg(F.min("service_point_id").alias("exposed_id"), F.max("service_point_id").alias("last"))
             .where("exposed_id = last"))
    premises = outages_public.select("outage_id", *node(outages_public)).join(alone, ["x", "y"]).select(
        F.lit("outages_public").alias("layer"), F.col("outage_id").alias("feature_id"), F.lit("premise").alias("exposes"), "exposed_id")

    g = F.col("geom")
    ends = (feeders.where(F.size(g) > 0).select("feeder_id", F.explode(F.array(F.get(g, 0), F.get(g, F.size(g) - 1))).alias("p"))
            .select("feeder_id", "p.x", "p.y").where(_finite(F.col("x"), F.col("y"))).distinct())
    sites = [df.select(F.lit(kind).alias("exposes"), F.col(f"{kind}_id").alias("exposed_id"), "geom.x", "geom.y")
             for kind, df in (("substation", substations), ("device", devices))]
    protected = ends.join(sites[0].unionByName(sites[1]), ["x", "y"]).select(
        F.lit("feeders_public").alias("layer"), F.col("feeder_id").alias("feature_id"), "exposes", "exposed_id")
    return premises.unionByName(protected).distinct()


def polls_of(pages: DataFrame, fmt: str, feed: str) -> DataFrame:
    """One row per poll: feed, poll_id, features on its good pages, whether it can be applied, and whether rows were skipped."""
    page = (feeds.parse_pages(pages).select("poll_id", "page_offset", "problem", "n_features")
            .groupBy("poll_id", "page_offset").agg(F.first("problem").alias("problem"), F.first("n_features").alias("n")))
    polls = page.groupBy("poll_id").agg(F.sum(F.when(F.col("problem").isNull(), F.col("n")).otherwise(0)).cast("long").alias("features"),
                                        F.bool_and(F.col("problem").isNull()).alias("valid"))
    if fmt == feeds.ESRI:
        odd = unsupported_geometry_polls(feeds.feature_rows(pages, fmt)).select("poll_id", F.lit(False).alias("applies"))
        polls = polls.join(odd, "poll_id", "left").withColumn("valid", F.col("valid") & F.coalesce("applies", F.lit(True))).drop("applies")
    short = feeds.feed_page_check(pages, feed).where("problem = 'short_page'").select("poll_id", F.lit(True).alias("skipped")).distinct()
    return polls.join(short, "poll_id", "left").withColumn("feed", F.lit(feed))


def sync_log_audit(log: DataFrame, outage_pages: DataFrame, feeder_pages: DataFrame) -> DataFrame:
    """The log's runs against the landed pages: run_id, feed, status, rows_upserted, features and a verdict.

    Runs of the simulator have no pages and are left out.
    """
    polls = polls_of(outage_pages, feeds.GEOJSON, "outage").unionByName(polls_of(feeder_pages, feeds.ESRI, "feeder"))
    runs = log.select("run_id", "status", "rows_upserted", "source")
    both = polls.withColumnRenamed("poll_id", "run_id").join(runs, "run_id", "full_outer").where("feed is not null or source <> 'simulate'")
    verdict = (F.when(F.col("status").isNull(), "no_log").when(F.col("feed").isNull(), "no_pages")
               .when(F.col("status") != "ok", F.when(F.col("valid"), "replayable").otherwise("failed"))
               .when(~F.col("valid"), "false_ok").when(F.col("skipped"), "rows_skipped")
               .when(~F.col("rows_upserted").eqNullSafe(F.col("features")), "count_differs").otherwise("agrees"))
    return both.select("run_id", "feed", "status", "rows_upserted", "features", verdict.alias("verdict"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRIVACY_EXPOSURE_SQL = """
WITH o AS (SELECT DISTINCT outage_id, round_even(geom.x / 2e-3, 0) AS x, round_even(geom.y / 2e-3, 0) AS y FROM outages WHERE status = 'active'),
s AS (SELECT DISTINCT service_point_id AS id, round_even(geom.x / 2e-3, 0) AS x, round_even(geom.y / 2e-3, 0) AS y FROM service_points),
f AS (SELECT * FROM feeders QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY last_edited DESC) = 1),
e AS (SELECT feeder_id, geom[1] AS p FROM f UNION SELECT feeder_id, geom[-1] FROM f),
i AS (SELECT 'substation' AS exposes, substation_id AS id, geom AS p FROM substations UNION ALL SELECT 'device', device_id, geom FROM devices)
SELECT 'outages_public' AS layer, outage_id AS feature_id, 'premise' AS exposes, s.id AS exposed_id
FROM o JOIN s USING (x, y) WHERE (SELECT count(*) FROM s t WHERE t.x = s.x AND t.y = s.y) = 1
UNION SELECT 'feeders_public', feeder_id, exposes, i.id FROM e JOIN i ON e.p.x = i.p.x AND e.p.y = i.p.y
"""

SYNC_LOG_AUDIT_SQL = f"""
WITH raw AS (SELECT 'outage' AS feed, * FROM outage_pages UNION ALL SELECT 'feeder', * FROM feeder_pages),
p AS (SELECT feed, poll_id, page_offset, any_value(body) AS body FROM raw GROUP BY ALL),
v AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') ELSE false END AS good
      FROM p),
g AS (SELECT DISTINCT poll_id FROM (SELECT poll_id, unnest(coalesce(json_extract(body, '$.features')::JSON[], []))->'$.geometry' AS g
                                    FROM v WHERE feed = 'feeder' AND good) x
      WHERE g IS NOT NULL AND json_type(g) <> 'NULL' AND NOT json_exists(g, '$.x') AND NOT json_exists(g, '$.paths') AND NOT json_exists(g, '$.rings')),
n AS (SELECT feed, poll_id, bool_and(good) AND NOT (feed = 'feeder' AND poll_id IN (SELECT poll_id FROM g)) AS valid,
             sum(CASE WHEN good THEN coalesce(json_array_length(body, '$.features'), 0) ELSE 0 END)::BIGINT AS features
      FROM v GROUP BY feed, poll_id),
s AS (SELECT DISTINCT feed, poll_id, true AS skipped FROM ({feeds.FEED_PAGE_CHECK_SQL}) c WHERE problem = 'short_page')
SELECT coalesce(run_id, n.poll_id) AS run_id, n.feed, status, rows_upserted, features,
       CASE WHEN run_id IS NULL THEN 'no_log' WHEN n.poll_id IS NULL THEN 'no_pages'
            WHEN status <> 'ok' THEN CASE WHEN valid THEN 'replayable' ELSE 'failed' END WHEN NOT valid THEN 'false_ok'
            WHEN skipped THEN 'rows_skipped' WHEN rows_upserted IS DISTINCT FROM features THEN 'count_differs' ELSE 'agrees' END AS verdict
FROM n LEFT JOIN s ON s.feed = n.feed AND s.poll_id = n.poll_id FULL OUTER JOIN sync_log l ON l.run_id = n.poll_id
WHERE n.poll_id IS NOT NULL OR source <> 'simulate'
"""
