"""Landed feature-service pages: validation and one row per feature.

Pages land as (poll_id, page_offset, fetched_at, body). A poll is one sync
run's listing of the whole service. It is valid only when every page is a JSON
object without an "error" key; one bad page fails the whole poll, so a
truncated body is never read as an empty page. A page landed twice counts
once. Features are numbered `seq = page_offset + pos`, which is the order in
which row-by-row upserts would have applied them, independent of how Spark
partitions the pages.

Page bodies are parsed after the shuffle that removes copies, which deals pages
evenly, however few files or polls they came in. Poll validity is an aggregate
with one row per poll, broadcast to the pages, so that pages are not gathered by poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.functions import json_values as jv

GEOJSON = "geojson"
ESRI = "esri"

# Name of the attribute object of a feature in each feed format.
ATTRIBUTE_KEY = {GEOJSON: "properties", ESRI: "attributes"}


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One row per (poll_id, page_offset): pages landed twice are identical copies."""
    return pages.dropDuplicates(["poll_id", "page_offset"])


def _is_object_text(body: Column) -> Column:
    return body.rlike(r"^\s*\{")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the body parsed once, and the page's verdict.

    Columns: poll_id, page_offset, fetched_at, v (variant or NULL), problem
    ('not_json', 'error_body' or NULL) and n_features (size of the features
    array, 0 when absent).
    """
    # The parser stops after the first value, so text after the body is only noticed inside a list: if the body is
    # one value, the list has just that and the number. The list is a column of its own, so that it is parsed once.
    framed = pages.select("poll_id", "page_offset", "fetched_at", _is_object_text(F.col("body")).alias("is_object"),
                          F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",1]"))).alias("framed"))
    alone = (F.try_variant_get("framed", "$[1]", "int").eqNullSafe(F.lit(1))
             & F.try_variant_get("framed", "$[2]", "variant").isNull())
    parsed = framed.select("poll_id", "page_offset", "fetched_at",
                           F.when(F.col("is_object") & alone, F.try_variant_get("framed", "$[0]", "variant")).alias("v"))
    features = F.try_variant_get(F.col("v"), "$.features", "array<variant>")
    return parsed.select(
        "poll_id", "page_offset", "fetched_at", "v",
        F.when(F.col("v").isNull(), F.lit("not_json"))
         .when(F.try_variant_get(F.col("v"), "$.error", "variant").isNotNull(), F.lit("error_body"))
         .alias("problem"),
        F.coalesce(F.size(features), F.lit(0)).alias("n_features"),
        F.when(F.try_variant_get(F.col("v"), "$.error", "variant").isNotNull(),
               F.to_json(F.try_variant_get(F.col("v"), "$.error", "variant"))).alias("error_text"),
    )


def poll_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per poll: valid, its run's now (earliest fetched_at) and an error message."""
    msg = F.when(F.col("problem") == "not_json",
                 F.format_string("page %d: body is not a JSON object", F.col("page_offset"))) \
           .when(F.col("problem") == "error_body",
                 F.format_string("page %d: service error %s", F.col("page_offset"), F.col("error_text")))
    return (parsed.groupBy("poll_id")
            .agg(F.bool_and(F.col("problem").isNull()).alias("valid"),
                 F.min("fetched_at").alias("run_at"),
                 F.min_by(msg, F.when(F.col("problem").isNotNull(), F.col("page_offset"))).alias("error")))


def valid_pages(parsed: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Parsed pages of valid polls only, by the polls' `verdicts` if these are known already."""
    verdicts = poll_verdicts(parsed) if verdicts is None else verdicts
    return parsed.join(F.broadcast(verdicts.where("valid").select("poll_id", "run_at")), "poll_id")


def feature_rows(pages: DataFrame, fmt: str, verdicts: DataFrame | None = None) -> DataFrame:
    """One row per feature of the valid polls' pages; `verdicts` as from `poll_verdicts`, if known.

    Columns: poll_id, page_offset, pos, seq, run_at, f (the feature as a
    variant) and geometry (variant, NULL when absent or JSON null). Read
    single attributes with `attribute`; `attributes_map` gives all of them.
    """
    parsed = parse_pages(dedupe_pages(pages))
    good = valid_pages(parsed, verdicts)
    exploded = good.select(
        "poll_id", "page_offset", "run_at",
        F.posexplode(F.try_variant_get(F.col("v"), "$.features", "array<variant>")).alias("pos", "f"))
    geom = F.try_variant_get(F.col("f"), "$.geometry", "variant")
    return exploded.select(
        "poll_id", "page_offset", F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("seq"), "run_at", "f",
        F.when(~F.coalesce(F.is_variant_null(geom), F.lit(False)), geom).alias("geometry"),
    )


def page_feature_rows(pages: DataFrame) -> DataFrame:
    """Features of every page that is a JSON object without an "error" key, valid poll or not.

    For profiles of what the service sends (geometry classes, attribute
    drift), where a failed poll's good pages still count.
    """
    parsed = parse_pages(dedupe_pages(pages)).where(F.col("problem").isNull())
    exploded = parsed.select(
        "poll_id", "page_offset", F.col("fetched_at").alias("run_at"),
        F.posexplode(F.try_variant_get(F.col("v"), "$.features", "array<variant>")).alias("pos", "f"))
    geom = F.try_variant_get(F.col("f"), "$.geometry", "variant")
    return exploded.select(
        "poll_id", "page_offset", F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("seq"), "run_at", "f",
        F.when(~F.coalesce(F.is_variant_null(geom), F.lit(False)), geom).alias("geometry"))


def attribute(fmt: str, name: str) -> Column:
    """One attribute of a feature row's `f`, by exact (case-sensitive) name; NULL when absent."""
    return F.try_variant_get(F.col("f"), f"$.{ATTRIBUTE_KEY[fmt]}.{name}", "variant")


def attributes_map(fmt: str) -> Column:
    """All attributes of a feature as map<string, variant>; empty when absent or null."""
    m = F.try_variant_get(F.col("f"), f"$.{ATTRIBUTE_KEY[fmt]}", "map<string,variant>")
    return F.coalesce(m, F.create_map().cast("map<string,variant>"))


def _feed_read(pages: DataFrame, fmt: str) -> DataFrame:
    rows = feature_rows(pages, fmt)
    key = ATTRIBUTE_KEY[fmt]
    obj = F.try_variant_get(F.col("f"), f"$.{key}", "variant")
    text = F.when(obj.isNotNull() & ~F.is_variant_null(obj), F.to_json(obj)).otherwise(F.lit("{}"))
    return rows.select(
        "poll_id", "page_offset", "pos", "seq", text.alias(key),
        F.when(F.col("geometry").isNotNull(), F.to_json(F.col("geometry"))).alias("geometry"))


def geojson_feed_read(pages: DataFrame) -> DataFrame:
    """Landed GeoJSON FeatureCollection pages → one row per feature, as JSON text."""
    return _feed_read(pages, GEOJSON)


def esri_feed_read(pages: DataFrame) -> DataFrame:
    """Landed Esri JSON pages → one row per feature, as JSON text."""
    return _feed_read(pages, ESRI)


def feed_page_check(pages: DataFrame, feed: str) -> DataFrame:
    """Pages that fail their poll, were landed twice, or show skipped features.

    'short_page': a page holding 1 to 999 features while a later offset of the
    same poll still holds features, which is what a server cap below the
    requested page size leaves when offsets step by 1000. Every landed copy is
    parsed where it lies; only the small per-page verdicts are shuffled.
    """
    verdicts = (parse_pages(pages).select("poll_id", "page_offset", "problem", "n_features")
                .groupBy("poll_id", "page_offset")
                .agg(F.count("*").alias("landings"), F.first("problem").alias("problem"),
                     F.first("n_features").alias("n_features")))
    last_full = (verdicts.where(F.col("problem").isNull() & (F.col("n_features") >= 1))
                 .groupBy("poll_id").agg(F.max("page_offset").alias("last_with_features")))
    with_last = verdicts.join(last_full, "poll_id", "left")
    problems = F.array_compact(F.array(
        F.col("problem"),
        F.when(F.col("landings") > 1, F.lit("duplicate_landing")),
        F.when(F.col("problem").isNull() & F.col("n_features").between(1, 999)
               & (F.col("page_offset") < F.col("last_with_features")), F.lit("short_page")),
    ))
    return (with_last.select(F.lit(feed).alias("feed"), "poll_id", "page_offset",
                             F.explode(problems).alias("problem")))


# Reference SQL (DuckDB) of the landed-page check, over both page tables.
FEED_PAGE_CHECK_SQL = """
WITH pages AS (SELECT 'outage' AS feed, * FROM outage_pages UNION ALL SELECT 'feeder', * FROM feeder_pages),
p AS (SELECT feed, poll_id, page_offset, count(*) AS landings, any_value(body) AS body
      FROM pages GROUP BY feed, poll_id, page_offset),
v AS (SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
                     WHEN json_exists(body, '$.error') THEN 'error_body' END AS problem,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  THEN coalesce(json_array_length(body, '$.features'), 0) ELSE 0 END AS n_features
      FROM p),
l AS (SELECT feed, poll_id, max(page_offset) AS last_with_features FROM v
      WHERE problem IS NULL AND n_features >= 1 GROUP BY feed, poll_id)
SELECT feed, poll_id, page_offset, problem FROM v WHERE problem IS NOT NULL
UNION ALL SELECT feed, poll_id, page_offset, 'duplicate_landing' FROM v WHERE landings > 1
UNION ALL SELECT v.feed, v.poll_id, v.page_offset, 'short_page' FROM v JOIN l USING (feed, poll_id)
  WHERE v.problem IS NULL AND v.n_features BETWEEN 1 AND 999 AND v.page_offset < l.last_with_features
"""


def _feed_read_sql(table: str, key: str) -> str:
    return f"""
WITH pages AS (SELECT poll_id, page_offset, any_value(body) AS body FROM {table} GROUP BY poll_id, page_offset),
pv AS (SELECT *, CASE WHEN coalesce(json_valid(body), false)
                      THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') ELSE false END AS ok
       FROM pages),
lists AS (SELECT poll_id, page_offset,
                 CASE WHEN ok THEN coalesce(json_extract(body, '$.features')::JSON[], []) ELSE [] END AS l
          FROM pv WHERE poll_id IN (SELECT poll_id FROM pv GROUP BY poll_id HAVING bool_and(ok))),
f AS (SELECT poll_id, page_offset, unnest(l) AS f, generate_subscripts(l, 1) AS i FROM lists)
SELECT poll_id, page_offset, (i - 1)::INTEGER AS pos, page_offset + i - 1 AS seq,
       CASE WHEN json_type(f, '$.{key}') IS NULL OR json_type(f, '$.{key}') = 'NULL' THEN '{{}}'
            ELSE json_extract(f, '$.{key}')::VARCHAR END AS {key},
       CASE WHEN json_type(f, '$.geometry') IS NULL OR json_type(f, '$.geometry') = 'NULL' THEN NULL
            ELSE json_extract(f, '$.geometry')::VARCHAR END AS geometry
FROM f
"""


# Reference SQL (DuckDB) of the two feed readers; JSON columns compare as parsed values.
GEOJSON_FEED_READ_SQL = _feed_read_sql("outage_pages", "properties")
ESRI_FEED_READ_SQL = _feed_read_sql("feeder_pages", "attributes")
