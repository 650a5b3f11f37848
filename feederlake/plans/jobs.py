"""Jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

`root` is the folder holding the project's tables (`<name>.parquet`). Jobs
that write files (reports, exports, publications, sync runs, streams, tile
pyramids) write under a new folder inside the session's shared folder (see
`feederlake.session.shared_dir`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.functions import labels
from feederlake.operators import analytics as an
from feederlake.operators import audits, merge, nearest, normalize, quality, redact, reliability, sequence, spatial, tiles
from feederlake.operators.simplify import simplify_lines as _simplify
from feederlake.operators.tile_content import tile_content as _tile_content
from feederlake.plans import sync
from feederlake.session import ensure_utc, run_dir
from feederlake.sinks import geojson, reports
from feederlake.sinks.publish import publish, read_layer_version
from feederlake.sources import feeds
from feederlake.sources.layers import (
    distinct_outages, flatten_point, latest_feeders, layer_scan as _layer_scan, read_layer)
from feederlake.streaming import health_stream, sync_stream

AS_OF = schemas.AS_OF

# Viewport of the bbox query: a downtown window, edges included.
VIEWPORT = (-86.60, 39.70, -86.40, 39.85)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_layer(spark, root, name)


def _layers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: _t(spark, root, n) for n in schemas.STORED_LAYERS}


def _outage_features(spark, root):
    return feeds.feature_rows(_t(spark, root, "outage_pages"), feeds.GEOJSON)


def _feeder_features(spark, root):
    return feeds.feature_rows(_t(spark, root, "feeder_pages"), feeds.ESRI)


# ---------------------------------------------------------------------------
# Analyst report

def outage_feeder_join(spark, root):
    return an.outage_feeder_join(_t(spark, root, "outages"), _t(spark, root, "feeders"))


def cause_summary(spark, root):
    return an.cause_summary_sorted(an.cause_summary(_t(spark, root, "outages"), _t(spark, root, "feeders")))


def cause_summary_csv(spark, root):
    path = f"{run_dir(spark, 'cause_summary')}/cause_summary.csv"
    summary = an.cause_summary(_t(spark, root, "outages"), _t(spark, root, "feeders"))
    reports.write_lines(reports.cause_summary_lines(summary), path)
    return reports.read_lines(spark, path)


def voltage_exposure(spark, root):
    return an.voltage_exposure(_t(spark, root, "outages"), _t(spark, root, "feeders"))


def analyst_report(spark, root):
    """Cause summary (returned and written as CSV) and voltage exposure (written)."""
    out = run_dir(spark, "analyst_report")
    outages, feeders = _t(spark, root, "outages"), _t(spark, root, "feeders")
    summary = an.cause_summary(outages, feeders)
    reports.write_lines(reports.cause_summary_lines(summary), f"{out}/cause_summary.csv")
    an.voltage_exposure(outages, feeders).coalesce(1).write.parquet(f"{out}/voltage_exposure")
    return an.cause_summary_sorted(summary)


def substation_rollup(spark, root):
    return an.substation_rollup(_t(spark, root, "outages"), _t(spark, root, "feeders"))


def feeder_outage_counts(spark, root):
    return an.feeder_outage_counts(_t(spark, root, "outages"), _t(spark, root, "feeders"))


def orphan_outage_feeders(spark, root):
    """The nearest feeder for outages that reports by feeder would lose."""
    return nearest.orphan_outage_feeders(_t(spark, root, "outages"), _t(spark, root, "feeders"))


def storm_hot_feeders(spark, root):
    return an.storm_hot_feeders(_t(spark, root, "outages"))


def affected_service_points(spark, root):
    return an.affected_service_points(_t(spark, root, "outages"), _t(spark, root, "devices"),
                                      _t(spark, root, "service_points"))


# ---------------------------------------------------------------------------
# Operations dashboard

def outage_kpis(spark, root):
    return an.outage_kpis(_t(spark, root, "outages"))


def outages_by_cause(spark, root):
    return an.outages_by_cause(_t(spark, root, "outages")).orderBy(F.desc("n"), F.asc_nulls_last("cause_category"))


def outage_enrich(spark, root):
    return an.outage_enrich(_t(spark, root, "outages"), AS_OF)


def crew_row_format(spark, root):
    return an.crew_row_format(an.outage_enrich(_t(spark, root, "outages"), AS_OF))


def crew_list(spark, root):
    return an.crew_list(an.outage_enrich(_t(spark, root, "outages"), AS_OF))


def eta_quantiles(spark, root):
    return an.eta_quantiles(an.outage_enrich(_t(spark, root, "outages"), AS_OF))


def restoration_durations(spark, root):
    return an.restoration_durations(_t(spark, root, "outages"))


def feeder_reliability_indices(spark, root):
    """How often and how long the average customer of each substation was without power last month."""
    return reliability.feeder_reliability_indices(_t(spark, root, "interruptions"), _t(spark, root, "outages"),
                                                  latest_feeders(_t(spark, root, "feeders")))


def restoration_curve(spark, root):
    """Customers without power, hour by hour over last month."""
    return reliability.restoration_curve(_t(spark, root, "interruptions"))


def outage_history(spark, root):
    """How each outage's reported values changed from poll to poll."""
    triaged = normalize.outage_feed_triage(_outage_features(spark, root))
    return reliability.outage_history(normalize.accepted_outages(triaged, keep_run_at=True))


def restoration_estimate_accuracy(spark, root):
    """How wrong the published restoration times were, by hours left until the power was back."""
    triaged = normalize.outage_feed_triage(_outage_features(spark, root))
    return reliability.restoration_estimate_accuracy(normalize.accepted_outages(triaged, keep_run_at=True), _t(spark, root, "interruptions"))


def vanished_outages(spark, root):
    """Outages still stored as active that the source no longer lists; the parsed feed is written once and read twice."""
    path = f"{run_dir(spark, 'vanished_outages')}/features"
    normalize.outage_feed_triage(_outage_features(spark, root)).write.parquet(path)
    features = spark.read.parquet(path)
    stored = merge.outage_upsert(distinct_outages(_t(spark, root, "outages")), features.where("reason is null"), AS_OF)
    pages = _t(spark, root, "outage_pages")
    skipped = feeds.feed_page_check(pages, "outage").where("problem = 'short_page'").select("poll_id")
    complete = feeds.poll_verdicts(feeds.parse_pages(pages)).where("valid").join(skipped, "poll_id", "left_anti")
    return reliability.vanished_outages(stored, features, complete)


def ops_dashboard(spark, root):
    """Indicators, outages by cause and the formatted crew list from one enriched set.

    The enriched set is written once and every panel reads it, as one data
    expression feeds several widgets. Long form: (panel, item, value, text).
    """
    path = f"{run_dir(spark, 'ops_dashboard')}/enriched"
    an.outage_enrich(_t(spark, root, "outages"), AS_OF).write.parquet(path)
    enriched = spark.read.parquet(path)
    k = an.outage_kpis_from_enriched(enriched)
    kpis = k.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("item"), F.col(c).cast("long").alias("value")) for c in k.columns])).alias("r")) \
        .select(F.lit("kpi").alias("panel"), "r.item", "r.value", F.lit(None).cast("string").alias("text"))
    causes = (enriched.groupBy("cause_category").agg(F.count("*").alias("n"))
              .select(F.lit("by_cause").alias("panel"), F.col("cause_category").alias("item"),
                      F.col("n").cast("long").alias("value"), F.lit(None).cast("string").alias("text")))
    crew = an.crew_list(enriched).join(an.crew_row_format(enriched).select("outage_id", "title", "body"),
                                       "outage_id")
    rows = crew.select(F.lit("crew_list").alias("panel"), F.col("outage_id").alias("item"),
                       F.col("rank").cast("long").alias("value"),
                       F.concat_ws("\n", "title", "body").alias("text"))
    return kpis.unionByName(causes).unionByName(rows)


# ---------------------------------------------------------------------------
# Scans and feeds

def layer_scan(spark, root):
    ensure_utc(spark)
    return _layer_scan(spark, root, "outages",
                       ["outage_id", "status", "cause_category", "customers_affected", "started_at"])


def geojson_feed_read(spark, root):
    return feeds.geojson_feed_read(_t(spark, root, "outage_pages"))


def esri_feed_read(spark, root):
    return feeds.esri_feed_read(_t(spark, root, "feeder_pages"))


def feed_page_check(spark, root):
    return feeds.feed_page_check(_t(spark, root, "outage_pages"), "outage").unionByName(
        feeds.feed_page_check(_t(spark, root, "feeder_pages"), "feeder"))


def outage_feed_normalize(spark, root):
    return normalize.outage_feed_normalize(_outage_features(spark, root))


def outage_feed_quarantine(spark, root):
    return normalize.outage_feed_quarantine(_outage_features(spark, root))


def feeder_feed_normalize(spark, root):
    return normalize.feeder_feed_normalize(_feeder_features(spark, root))


def esri_geometry_convert(spark, root):
    return normalize.esri_geometry_convert(feeds.page_feature_rows(_t(spark, root, "feeder_pages")))


def feed_distinct_keys(spark, root, rsd: float = 0.005):
    """Per valid poll: accepted features and an estimate of distinct outages (HyperLogLog++)."""
    norm = normalize.outage_feed_normalize(_outage_features(spark, root))
    return norm.groupBy("poll_id").agg(
        F.count("*").cast("long").alias("n_features"),
        F.approx_count_distinct("outage_id", rsd).cast("long").alias("distinct_outages"))


def outage_feed_collapse(spark, root):
    return merge.outage_feed_collapse(normalize.outage_feed_normalize(_outage_features(spark, root)))


def feeder_feed_collapse(spark, root):
    return merge.feeder_feed_collapse(normalize.feeder_feed_normalize(_feeder_features(spark, root)))


def outage_feed_drift(spark, root):
    return quality.feed_drift(feeds.page_feature_rows(_t(spark, root, "outage_pages")), feeds.GEOJSON,
                              quality.OUTAGE_FEED_EXPECTED,
                              quality.OUTAGE_FEED_FALLBACK)


def feeder_feed_drift(spark, root):
    return quality.feed_drift(feeds.page_feature_rows(_t(spark, root, "feeder_pages")), feeds.ESRI,
                              quality.FEEDER_FEED_EXPECTED,
                              quality.FEEDER_FEED_FALLBACK)


# ---------------------------------------------------------------------------
# Merges

def _upserted_outages(spark, root) -> DataFrame:
    return merge.outage_upsert(_t(spark, root, "outages").transform(distinct_outages),
                               normalize.outage_feed_normalize(_outage_features(spark, root)), AS_OF)


def outage_upsert(spark, root):
    return _upserted_outages(spark, root)


def feeder_upsert(spark, root):
    return merge.feeder_upsert(latest_feeders(_t(spark, root, "feeders")),
                               normalize.feeder_feed_normalize(_feeder_features(spark, root)), AS_OF)


def outage_insert_new(spark, root):
    return merge.outage_insert_new(distinct_outages(_t(spark, root, "outages")),
                                   normalize.outage_feed_normalize(_outage_features(spark, root)), AS_OF)


def outage_restore(spark, root, confirm_after: dt.timedelta = dt.timedelta(hours=2)):
    """Restore active outages whose estimated restoration passed more than two hours ago."""
    current = distinct_outages(_t(spark, root, "outages"))
    cutoff = F.lit(AS_OF - confirm_after).cast("timestamp")
    ids = current.where((F.col("status") == "active") & (F.col("est_restoration") < cutoff)).select("outage_id")
    return merge.outage_restore(current, ids, AS_OF)


# ---------------------------------------------------------------------------
# Public layers and the boundary

def redacted_feed(spark, root):
    return redact.redacted_feed(_t(spark, root, "outages"))


def outages_public(spark, root):
    return redact.outages_public_flat(_t(spark, root, "outages"))


def feeders_public(spark, root):
    return redact.feeders_public(_t(spark, root, "feeders"))


def _public_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    cols = [c for c in schemas.OUTAGES_PUBLIC_COLUMNS if c != "outage_id"]
    o = old.select("outage_id", F.struct(*cols).alias("o"))
    n = new.select("outage_id", F.struct(*cols).alias("n"))
    j = o.join(n, "outage_id", "full_outer")
    change = (F.when(F.col("o").isNull(), F.lit("added")).when(F.col("n").isNull(), F.lit("removed"))
              .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("changed")))
    return j.select("outage_id", change.alias("change"), "o", "n").where(F.col("change").isNotNull())


def _old_new_public(spark, root):
    outages = _t(spark, root, "outages")
    old = redact.outages_public(outages)
    new = redact.outages_public(merge.outages_table(_upserted_outages(spark, root)), dedupe=False)
    return old, new


def public_changeset(spark, root):
    old, new = _old_new_public(spark, root)
    return _public_diff(old, new).select("outage_id", "change")


def tile_invalidation(spark, root):
    """Tiles holding the old or new public point of every changed outage."""
    old, new = _old_new_public(spark, root)
    diff = _public_diff(old, new)
    points = diff.select("outage_id", F.col("o.geom").alias("geom")).unionByName(
        diff.select("outage_id", F.col("n.geom").alias("geom")))
    return tiles.point_tiles(points, "outage_id").select("z", "x", "y").distinct()


def outages_public_geojson(spark, root):
    pub = redact.outages_public(_t(spark, root, "outages"))
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    props = [F.col("outage_id"), F.col("status"), F.col("cause_category"),
             F.date_format("started_at", iso).alias("started_at"),
             F.date_format("est_restoration", iso).alias("est_restoration"), F.col("customers_band")]
    geometry = geojson.point_geometry(F.col("geom"), decimals=None)
    return pub.select("outage_id", geojson.feature_json(props, geometry).alias("feature"))


def boundary_audit(spark, root):
    return quality.boundary_audit({
        "outages_public": redact.outages_public(_t(spark, root, "outages")),
        "feeders_public": redact.feeders_public(_t(spark, root, "feeders"))})


def public_publish(spark, root):
    """Publish both public layers as a new version behind the audit; report rows per layer."""
    out = run_dir(spark, "public")
    published, version, _ = publish(spark, out, {
        "outages_public": redact.outages_public(_t(spark, root, "outages")),
        "feeders_public": redact.feeders_public(_t(spark, root, "feeders"))})
    return spark.createDataFrame([(layer, version.rows(layer) or 0, published) for layer in schemas.PUBLIC_LAYERS],
                                 "layer string, rows long, published boolean")


def privacy_exposure(spark, root):
    """What the public map gives away; the list is internal and is never published."""
    return audits.privacy_exposure(redact.outages_public(_t(spark, root, "outages")), latest_feeders(_t(spark, root, "feeders")),
                                   *[_t(spark, root, name) for name in ("service_points", "substations", "devices")])


# ---------------------------------------------------------------------------
# Quality

def constraint_check(spark, root):
    return quality.constraint_check(_layers(spark, root))


def geometry_contract(spark, root):
    return quality.geometry_contract(_layers(spark, root))


def layer_stats(spark, root):
    return quality.layer_stats(_layers(spark, root))


def null_profile(spark, root):
    return quality.null_profile(_t(spark, root, "outages"))


def sync_health(spark, root):
    return sync.sync_health(_t(spark, root, "sync_log"), AS_OF, 180)


def sync_log_audit(spark, root):
    """The sync log checked against the landed pages."""
    return audits.sync_log_audit(*[_t(spark, root, name) for name in ("sync_log", "outage_pages", "feeder_pages")])


def sync_health_stream(spark, root):
    ensure_utc(spark)
    work = run_dir(spark, "sync_health_stream")
    rows = health_stream.sync_log_stream(spark, f"{root}/sync_log.parquet")
    health_stream.run_health_stream(spark, rows, f"{work}/health", f"{work}/checkpoint")
    return health_stream.read_health(spark, f"{work}/health", AS_OF, 180)


# ---------------------------------------------------------------------------
# Geometry

def translate_layer(spark, root):
    return spatial.translate_layer(latest_feeders(_t(spark, root, "feeders")), "feeder_id", 0.00005, -0.00005)


def points_along_lines(spark, root):
    return spatial.points_along_lines(latest_feeders(_t(spark, root, "feeders")), "feeder_id", 5)


def child_fanout(spark, root):
    return sequence.feeder_devices(_t(spark, root, "feeders"), 5)


def snap_points(spark, root):
    return spatial.snap_outages(_t(spark, root, "outages"), schemas.PUBLIC_GRID)


def simplify_lines(spark, root):
    f = latest_feeders(_t(spark, root, "feeders")).select("feeder_id", "geom")
    return _simplify(f, schemas.PUBLIC_TOLERANCE)


def make_points(spark, root):
    sp = _t(spark, root, "service_points").select(
        "service_point_id", F.col("geom.x").alias("lon"), F.col("geom.y").alias("lat"))
    return spatial.make_points(sp, "lon", "lat", ["service_point_id"])


def radial_lines(spark, root):
    return spatial.radial_lines(_t(spark, root, "substations"), "substation_id", 0.025, -0.0125)


def bbox_filter(spark, root, box: tuple[float, float, float, float] = VIEWPORT):
    return spatial.bbox_filter(redact.outages_public(_t(spark, root, "outages")),
                               latest_feeders(_t(spark, root, "feeders")), *box)


def sequence_ids(spark, root):
    return sequence.sequence_ids(_t(spark, root, "service_points"))


def sample_rows(spark, root):
    return sequence.sample_service_points(_t(spark, root, "service_points"), 1000, 7)


# ---------------------------------------------------------------------------
# Tiles and map display

def outage_tiles(spark, root):
    return tiles.point_tiles(redact.outages_public(_t(spark, root, "outages")), "outage_id")


def feeder_tiles(spark, root):
    return tiles.line_tiles(latest_feeders(_t(spark, root, "feeders")), "feeder_id")


def tile_outage_counts(spark, root):
    return tiles.tile_counts(redact.outages_public(_t(spark, root, "outages")))


def _published_layers(spark, root, out: str) -> tuple[DataFrame, DataFrame]:
    """Publishes both layers below `out` and reads them back; tiles show nothing that isn't published."""
    published, version, _ = publish(spark, f"{out}/public", {
        "outages_public": redact.outages_public(_t(spark, root, "outages")),
        "feeders_public": redact.feeders_public(_t(spark, root, "feeders"))})
    if not published:
        raise RuntimeError("public layers failed the privacy audit; no tiles built")
    return read_layer_version(spark, version, "outages_public"), read_layer_version(spark, version, "feeders_public")


def tile_build(spark, root):
    """Publish both layers, then tile them; the pyramid is written partitioned by layer and z."""
    out = run_dir(spark, "tiles")
    op, fp = _published_layers(spark, root, out)
    pts = tiles.point_tiles(op, "outage_id").select(
        F.lit("outages_public").alias("layer"), "z", "x", "y", F.col("outage_id").alias("feature_id"))
    lines = tiles.line_tiles(fp, "feeder_id").select(
        F.lit("feeders_public").alias("layer"), "z", "x", "y", F.col("feeder_id").alias("feature_id"))
    pts.unionByName(lines).write.partitionBy("layer", "z").parquet(f"{out}/pyramid")
    return spark.read.parquet(f"{out}/pyramid").select("layer", F.col("z").cast("int"), "x", "y", "feature_id")


def tile_content(spark, root):
    """Publish both layers, then write what each tile shows of them, partitioned by layer and z."""
    out = run_dir(spark, "tile-content")
    content = _tile_content(*_published_layers(spark, root, out))
    content.write.partitionBy("layer", "z").parquet(f"{out}/tiles")
    return spark.read.schema(content.schema).parquet(f"{out}/tiles")


def outage_map_features(spark, root):
    pub = redact.outages_public(_t(spark, root, "outages"))
    band = F.col("customers_band")
    return pub.select(
        "outage_id",
        labels.lookup(band, labels.OUTAGE_RADIUS, labels.OUTAGE_RADIUS_OTHER).cast("int").alias("radius"),
        labels.lookup(band, labels.OUTAGE_COLORS, labels.OUTAGE_COLOR_OTHER).alias("color"),
        F.coalesce(F.date_format("est_restoration", "yyyy-MM-dd HH:mm:ss"), F.lit("assessing")).alias("restoration"))


def feeder_map_features(spark, root):
    pub = latest_feeders(_t(spark, root, "feeders").select("feeder_id", "voltage_class", "last_edited"))
    return pub.select("feeder_id", labels.lookup(F.col("voltage_class"), labels.FEEDER_LINE_COLORS,
                                                 labels.FEEDER_LINE_OTHER).alias("line_color"))


# ---------------------------------------------------------------------------
# Export

EXPORT_KEYS = {"substations": "substation_id", "feeders": "feeder_id", "devices": "device_id",
               "service_points": "service_point_id"}


def network_export(spark, root, shard_bytes: int = geojson.SHARD_BYTES):
    """The four network layers as GeoJSON FeatureCollection shards, read back."""
    out = f"{run_dir(spark, 'network_export')}/geojson"
    feats = None
    for layer, key in EXPORT_KEYS.items():
        f = geojson.layer_features(_t(spark, root, layer), layer, key, line=(layer == "feeders"))
        feats = f if feats is None else feats.unionByName(f)
    geojson.write_feature_collections(feats, out, shard_bytes)
    return geojson.read_feature_collections(spark, out, EXPORT_KEYS)


# ---------------------------------------------------------------------------
# Sync runs and streams

def outage_sync_run(spark, root):
    work = run_dir(spark, "outage_sync")
    return sync.outage_sync_run(spark, _t(spark, root, "outage_pages"), _t(spark, root, "outages"),
                                _t(spark, root, "feeders"), work, f"{work}/public")


def feeder_sync_run(spark, root):
    work = run_dir(spark, "feeder_sync")
    return sync.feeder_sync_run(spark, _t(spark, root, "feeder_pages"), _t(spark, root, "feeders"),
                                _t(spark, root, "outages"), work, f"{work}/public")


def lake_sync(spark, root):
    """Both feeds' polls applied to one lake, run by run."""
    work = run_dir(spark, "lake_sync")
    return sync.lake_sync(spark, *[_t(spark, root, name) for name in ("outage_pages", "feeder_pages", "outages", "feeders")],
                          work, f"{work}/public")


def outage_sync_stream(spark, root):
    work = run_dir(spark, "outage_stream")
    job = sync_stream.outage_stream_job(spark, work, f"{work}/public", _t(spark, root, "outages"),
                                        _t(spark, root, "feeders"))
    pages = sync_stream.page_stream(spark, f"{root}/outage_pages.parquet")
    sync_stream.run_sync_stream(spark, job, pages, f"{work}/checkpoint")
    return flatten_point(job.current_table())


def feeder_sync_stream(spark, root):
    work = run_dir(spark, "feeder_stream")
    job = sync_stream.feeder_stream_job(spark, work, f"{work}/public", _t(spark, root, "feeders"),
                                        _t(spark, root, "outages"))
    pages = sync_stream.page_stream(spark, f"{root}/feeder_pages.parquet")
    sync_stream.run_sync_stream(spark, job, pages, f"{work}/checkpoint")
    return job.current_table()

