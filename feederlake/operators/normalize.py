"""Map drifting feed attributes to table columns.

The sync resolves each column through an alias chain evaluated like Python's
`or`: the first truthy value wins, else the last alias's value. So a numeric
0 in an early alias is skipped while the text "0" is kept; plain `coalesce`
would differ. Rows that cannot be stored are not dropped silently: for
outages, `outage_feed_quarantine` lists each with its reason, and every
feature of a valid poll lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.functions import json_values as jv
from feederlake.sources import feeds
from feederlake.schemas import geom_meta

# Alias chains of the outage feed, tried left to right.
OUTAGE_ALIASES = {
    "outage_id": ["outage_id", "OUTAGE_ID", "OBJECTID"],
    "feeder_id": ["feeder_id", "FEEDER_ID"],
    "cause_category": ["cause_category", "CAUSE"],
    "customers_affected": ["customers_affected", "CUST_AFFECTED", "customer_affected"],
}
# Outage feed properties read under one name only.
OUTAGE_SINGLE = ["status", "crew_notes", "started_at", "est_restoration"]

# Feeder columns read as the lower-case name, then its upper-case form.
FEEDER_COLUMNS = ["feeder_id", "substation_id", "voltage_class", "phase", "customers_served"]
FEEDER_ALIASES = {c: [c, c.upper()] for c in FEEDER_COLUMNS}

QUARANTINE_REASONS = ["no_id", "no_geometry", "bad_count", "bad_time"]

NORMALIZED_OUTAGE_COLUMNS = ["poll_id", "seq", "outage_id", "feeder_id", "status", "cause_category",
                             "crew_notes", "started_at", "est_restoration", "customers_affected", "x", "y"]


def _point_coords(g: Column) -> tuple[Column, Column, Column]:
    """(ok, x, y) of a GeoJSON geometry that is a Point with two numeric coordinates."""
    coords = F.try_variant_get(g, "$.coordinates", "array<variant>")
    cx, cy = F.try_element_at(coords, F.lit(1)), F.try_element_at(coords, F.lit(2))
    ok = (F.coalesce(F.try_variant_get(g, "$.type", "string") == "Point", F.lit(False))
          & F.coalesce(F.size(coords) == 2, F.lit(False))
          & F.coalesce(jv.json_type(cx) == "number", F.lit(False))
          & F.coalesce(jv.json_type(cy) == "number", F.lit(False)))
    return ok, F.try_variant_get(cx, "$", "double"), F.try_variant_get(cy, "$", "double")


def _decoded_attrs(features: DataFrame, fmt: str, names: list[str], keep: list[str],
                   extra: dict[str, Column]) -> tuple[DataFrame, dict[str, str]]:
    """Feature rows with each attribute in `names` decoded to kind and text columns.

    Attribute names may differ only in case, which Spark column names may not,
    so each gets a positional column name; the returned map translates.
    `extra` adds further columns computed from the raw feature (geometry).
    """
    cols = {n: f"a{i}" for i, n in enumerate(names)}
    base = features.select(*keep, *[c.alias(n) for n, c in extra.items()], "f")
    return jv.with_kinds(base, {cols[n]: feeds.attribute(fmt, n) for n in names}).drop("f"), cols


def _outage_resolved(features: DataFrame) -> DataFrame:
    """Resolve every alias chain once; later steps read plain columns.

    Staged projections: attribute kinds and texts, the chosen alias per
    column, then the typed outage values and the rejection tests.
    """
    names = sorted({n for chain in OUTAGE_ALIASES.values() for n in chain} | set(OUTAGE_SINGLE))
    ok, x, y = _point_coords(F.col("geometry"))
    decoded, cols = _decoded_attrs(features, feeds.GEOJSON, names, ["poll_id", "seq", "run_at"],
                                   {"_point_ok": ok, "x": F.when(ok, x), "y": F.when(ok, y)})
    picks = {}
    for col, chain in OUTAGE_ALIASES.items():
        picks[col + jv.KIND], picks[col] = jv.first_of([cols[n] for n in chain])
    for col in OUTAGE_SINGLE:
        picks[col + jv.KIND], picks[col] = jv.ks(cols[col])
    chosen = decoded.select("poll_id", "seq", "run_at", "x", "y", "_point_ok",
                            *[c.alias(n) for n, c in picks.items()])
    st_k, st = jv.ks("status")
    values = chosen.select(
        "poll_id", "seq", "run_at",
        jv.id_text(*jv.ks("outage_id")).alias("outage_id"),
        jv.plain_text(*jv.ks("feeder_id")).alias("feeder_id"),
        F.when(jv.truthy(st_k, st), F.lower(st)).otherwise(F.lit("active")).alias("status"),
        jv.plain_text(*jv.ks("cause_category")).alias("cause_category"),
        jv.plain_text(*jv.ks("crew_notes")).alias("crew_notes"),
        jv.timestamp_value(*jv.ks("started_at")).alias("started_at"),
        jv.timestamp_value(*jv.ks("est_restoration")).alias("est_restoration"),
        jv.count_value(*jv.ks("customers_affected")).alias("customers_affected"),
        "x", "y", "_point_ok",
        jv.is_json_null(F.col("customers_affected" + jv.KIND)).alias("_count_null"),
        jv.is_json_null(F.col("started_at" + jv.KIND)).alias("_started_null"),
        jv.is_json_null(F.col("est_restoration" + jv.KIND)).alias("_est_null"))
    return values.select(
        *NORMALIZED_OUTAGE_COLUMNS, "run_at",
        F.when(~F.col("_point_ok"), F.lit("no_geometry")).alias("_geom_problem"),
        (~F.col("_count_null") & F.col("customers_affected").isNull()).alias("_bad_count"),
        ((~F.col("_started_null") & F.col("started_at").isNull())
         | (~F.col("_est_null") & F.col("est_restoration").isNull())).alias("_bad_time"))


def _with_reason(resolved: DataFrame) -> DataFrame:
    reason = (F.when(F.col("outage_id").isNull() | (F.col("outage_id") == ""), F.lit("no_id"))
              .when(F.col("_geom_problem").isNotNull(), F.lit("no_geometry"))
              .when(F.col("_bad_count"), F.lit("bad_count"))
              .when(F.col("_bad_time"), F.lit("bad_time")))
    return resolved.withColumn("reason", reason)


def outage_feed_triage(features: DataFrame) -> DataFrame:
    """Resolved outage features with a `reason` column, NULL for accepted rows.

    Callers that need both the accepted rows and the quarantine should persist
    or write this once and split it, so the pages are parsed once.
    """
    return _with_reason(_outage_resolved(features)).drop("_geom_problem", "_bad_count", "_bad_time")


def split_rows(triaged: DataFrame, accepted: bool, cols: list[str]) -> DataFrame:
    """Accepted (reason NULL) or rejected rows of a triaged frame.

    Written as a generator over a one-element array rather than a filter: a
    filter on `reason` would be pushed below the projections that compute it,
    with every derived column inlined into the predicate, so each value would
    be computed twice and the generated code would grow past the JVM limit.
    """
    keep = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    return triaged.select(F.inline(F.filter(F.array(F.struct(*cols)), lambda _: keep)))


def accepted_outages(triaged: DataFrame, keep_run_at: bool = False) -> DataFrame:
    cols = NORMALIZED_OUTAGE_COLUMNS + (["run_at"] if keep_run_at else [])
    return split_rows(triaged, True, cols)


def rejected_outages(triaged: DataFrame) -> DataFrame:
    return split_rows(triaged, False, ["poll_id", "seq", "reason"])


def outage_feed_normalize(features: DataFrame) -> DataFrame:
    """Accepted outage features as outage columns, geometry as x and y."""
    return accepted_outages(outage_feed_triage(features))


def outage_feed_quarantine(features: DataFrame) -> DataFrame:
    """Outage features that cannot be stored, with the first reason that applies."""
    return rejected_outages(outage_feed_triage(features))


# ---------------------------------------------------------------------------
# Network (Esri JSON) feed

def esri_geometry_class(g: Column) -> tuple[Column, Column, Column]:
    """(geom_type, n_parts, n_vertices) of an Esri JSON geometry.

    First rule that applies: NULL stays NULL; a key `x` is a Point; `paths`
    with exactly one path is a LineString, with any other number a
    MultiLineString; `rings` is a Polygon; anything else is 'error'.
    """
    paths = F.try_variant_get(g, "$.paths", "array<array<variant>>")
    rings = F.try_variant_get(g, "$.rings", "array<array<variant>>")

    def has(key: str) -> Column:
        return F.try_variant_get(g, f"$.{key}", "variant").isNotNull()

    parts = F.coalesce(paths, rings)
    n_vertices = F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.size(p))
    geom_type = (F.when(g.isNull(), F.lit(None).cast("string"))
                 .when(has("x"), F.lit("Point"))
                 .when(has("paths") & (F.coalesce(F.size(paths), F.lit(-1)) == 1), F.lit("LineString"))
                 .when(has("paths"), F.lit("MultiLineString"))
                 .when(has("rings"), F.lit("Polygon"))
                 .otherwise(F.lit("error")))
    n_parts = (F.when(geom_type == "Point", F.lit(1))
               .when(geom_type.isin("LineString", "MultiLineString", "Polygon"),
                     F.coalesce(F.size(parts), F.lit(0))))
    n_vert = (F.when(geom_type == "Point", F.lit(1))
              .when(geom_type.isin("LineString", "MultiLineString", "Polygon"),
                    F.coalesce(n_vertices, F.lit(0))))
    return geom_type, n_parts.cast("int"), n_vert.cast("int")


def esri_single_path(g: Column) -> Column:
    """The vertices of an Esri geometry's only path as a line of (x, y) structs."""
    path = F.try_element_at(F.try_variant_get(g, "$.paths", "array<array<array<double>>>"), F.lit(1))
    return F.transform(path, lambda v: F.struct(F.try_element_at(v, F.lit(1)).alias("x"),
                                                F.try_element_at(v, F.lit(2)).alias("y")))


def esri_geometry_convert(features: DataFrame) -> DataFrame:
    """Classify each feature's Esri geometry (see `esri_geometry_class`)."""
    t, n_parts, n_vert = esri_geometry_class(F.col("geometry"))
    return features.select("poll_id", "seq", t.alias("geom_type"), n_parts.alias("n_parts"),
                           n_vert.alias("n_vertices"))


def unsupported_geometry_polls(features: DataFrame) -> DataFrame:
    """Polls holding a feature whose Esri geometry is none of point, paths or rings."""
    geom_type, _, _ = esri_geometry_class(F.col("geometry"))
    return features.where(geom_type == "error").select("poll_id").distinct()


def feeder_feed_resolved(features: DataFrame) -> DataFrame:
    """Resolved feeder features of every poll with a `reason` column, NULL for accepted rows.

    A poll that holds an unsupported geometry (`geom_type` 'error') must not be applied; see `feeder_feed_triage`.
    """
    names = sorted({n for chain in FEEDER_ALIASES.values() for n in chain})
    geom_type, _, _ = esri_geometry_class(F.col("geometry"))
    decoded, cols = _decoded_attrs(features, feeds.ESRI, names, ["poll_id", "seq", "run_at"],
                                   {"geom_type": geom_type, "geom": esri_single_path(F.col("geometry"))})
    picks = {}
    for col, chain in FEEDER_ALIASES.items():
        picks[col + jv.KIND], picks[col] = jv.first_of([cols[n] for n in chain])
    chosen = decoded.select("poll_id", "seq", "run_at", "geom_type", "geom",
                            *[c.alias(n) for n, c in picks.items()])
    resolved = chosen.select(
        "poll_id", "seq", "run_at",
        jv.id_text(*jv.ks("feeder_id")).alias("feeder_id"),
        *[jv.plain_text(*jv.ks(c)).alias(c) for c in ("substation_id", "voltage_class", "phase")],
        jv.count_value(*jv.ks("customers_served")).alias("customers_served"),
        jv.is_json_null(F.col("customers_served" + jv.KIND)).alias("_served_null"),
        "geom_type", "geom")
    reason = (F.when(F.col("feeder_id").isNull() | (F.col("feeder_id") == ""), F.lit("no_id"))
              .when(~F.col("_served_null") & F.col("customers_served").isNull(), F.lit("bad_count"))
              .when(F.coalesce(F.col("geom_type"), F.lit("")) != "LineString", F.lit("not_linestring")))
    return (resolved.withColumn("reason", reason)
            .withColumn("geom", F.col("geom").alias("geom", metadata=geom_meta("LineString")))
            .drop("_served_null"))


def feeder_feed_triage(features: DataFrame) -> DataFrame:
    """Resolved feeder features with a `reason` column, NULL for accepted rows.

    Polls that hold an unsupported geometry ('error') are removed whole, since
    a sync of such a poll fails.
    """
    return feeder_feed_resolved(features).join(F.broadcast(unsupported_geometry_polls(features)), "poll_id", "left_anti")


NORMALIZED_FEEDER_COLUMNS = ["poll_id", "seq", "feeder_id", "substation_id", "voltage_class", "phase",
                             "customers_served", "geom"]


def accepted_feeders(triaged: DataFrame, keep_run_at: bool = False) -> DataFrame:
    cols = NORMALIZED_FEEDER_COLUMNS + (["run_at"] if keep_run_at else [])
    return split_rows(triaged, True, cols).withColumn(
        "geom", F.col("geom").alias("geom", metadata=geom_meta("LineString")))


def rejected_feeders(triaged: DataFrame) -> DataFrame:
    return split_rows(triaged, False, ["poll_id", "seq", "reason"])


def feeder_feed_normalize(features: DataFrame) -> DataFrame:
    """Accepted network feed features as feeder columns with a line geometry."""
    return accepted_feeders(feeder_feed_triage(features))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the outage feed triage: every feature of a valid
# poll with its normalized columns and its rejection reason (NULL if accepted).

def _sql_kind(key: str) -> str:
    return f"json_type(f, '$.properties.{key}')"


def _sql_text(key: str) -> str:
    return f"(f ->> '$.properties.{key}')"


def _sql_truthy(key: str) -> str:
    k, s = _sql_kind(key), _sql_text(key)
    return (f"(CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN false WHEN {k} = 'VARCHAR' THEN {s} <> '' "
            f"WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast({s} AS DOUBLE) <> 0 "
            f"WHEN {k} = 'BOOLEAN' THEN {s} = 'true' ELSE true END)")


def _sql_first(keys: list[str], part) -> str:
    branches = " ".join(f"WHEN {_sql_truthy(k)} THEN {part(k)}" for k in keys[:-1])
    return f"(CASE {branches} ELSE {part(keys[-1])} END)"


def _sql_number(kind: str) -> str:
    return f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))"


def _sql_time(key: str) -> str:
    k, s = _sql_kind(key), _sql_text(key)
    return (f"(CASE WHEN {k} = 'VARCHAR' AND regexp_full_match({s}, "
            "'\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)') "
            f"THEN try_cast({s} AS TIMESTAMPTZ) WHEN {_sql_number(k)} THEN make_timestamp(try_cast(round(try_cast({s} AS DECIMAL(38,3)) * 1000) AS BIGINT)) END)")


_ID = ["outage_id", "OUTAGE_ID", "OBJECTID"]
_COUNT = ["customers_affected", "CUST_AFFECTED", "customer_affected"]

OUTAGE_FEED_TRIAGE_SQL = f"""
WITH pages AS (SELECT poll_id, page_offset, any_value(body) AS body FROM outage_pages GROUP BY poll_id, page_offset),
pv AS (SELECT *, CASE WHEN coalesce(json_valid(body), false)
                      THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') ELSE false END AS ok
       FROM pages),
polls AS (SELECT poll_id FROM pv GROUP BY poll_id HAVING bool_and(ok)),
lists AS (SELECT poll_id, page_offset,
                 CASE WHEN ok THEN coalesce(json_extract(body, '$.features')::JSON[], []) ELSE [] END AS l
          FROM pv WHERE poll_id IN (SELECT poll_id FROM polls)),
feat AS (SELECT poll_id, page_offset + i - 1 AS seq, f
         FROM (SELECT poll_id, page_offset, unnest(l) AS f, generate_subscripts(l, 1) AS i FROM lists) t),
r AS (SELECT poll_id, seq,
  (CASE WHEN {_sql_first(_ID, _sql_kind)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        THEN try_cast(try_cast({_sql_first(_ID, _sql_text)} AS DECIMAL(38,0)) AS VARCHAR)
        ELSE {_sql_first(_ID, _sql_text)} END) AS outage_id,
  {_sql_first(["feeder_id", "FEEDER_ID"], _sql_text)} AS feeder_id,
  CASE WHEN {_sql_truthy("status")} THEN lower({_sql_text("status")}) ELSE 'active' END AS status,
  {_sql_first(["cause_category", "CAUSE"], _sql_text)} AS cause_category,
  {_sql_text("crew_notes")} AS crew_notes,
  {_sql_time("started_at")} AS started_at,
  {_sql_time("est_restoration")} AS est_restoration,
  {_sql_first(_COUNT, _sql_kind)} AS count_kind,
  {_sql_first(_COUNT, _sql_text)} AS count_text,
  {_sql_kind("started_at")} AS started_kind, {_sql_kind("est_restoration")} AS est_kind,
  json_type(f, '$.geometry.coordinates[0]') AS cx_kind, json_type(f, '$.geometry.coordinates[1]') AS cy_kind,
  json_array_length(f, '$.geometry.coordinates') AS n_coords, f ->> '$.geometry.type' AS gtype,
  try_cast(f ->> '$.geometry.coordinates[0]' AS DOUBLE) AS x, try_cast(f ->> '$.geometry.coordinates[1]' AS DOUBLE) AS y
  FROM feat),
c AS (SELECT *, CASE WHEN {_sql_number("count_kind")} THEN try_cast(round(try_cast(count_text AS DECIMAL(38,6))) AS INTEGER)
                     WHEN count_kind = 'VARCHAR' AND regexp_full_match(count_text, '[+-]?[0-9]+')
                     THEN try_cast(count_text AS INTEGER) END AS customers_affected
      FROM r)
SELECT poll_id, seq, outage_id, feeder_id, status, cause_category, crew_notes, started_at, est_restoration,
       customers_affected, x, y,
       CASE WHEN outage_id IS NULL OR outage_id = '' THEN 'no_id'
            WHEN NOT (coalesce(gtype = 'Point', false) AND coalesce(n_coords = 2, false)
                      AND {_sql_number("cx_kind")} AND {_sql_number("cy_kind")}) THEN 'no_geometry'
            WHEN count_kind IS NOT NULL AND count_kind <> 'NULL' AND customers_affected IS NULL THEN 'bad_count'
            WHEN (started_kind IS NOT NULL AND started_kind <> 'NULL' AND started_at IS NULL)
              OR (est_kind IS NOT NULL AND est_kind <> 'NULL' AND est_restoration IS NULL) THEN 'bad_time'
       END AS reason
FROM c
"""

OUTAGE_FEED_NORMALIZE_SQL = f"""
SELECT poll_id, seq, outage_id, feeder_id, status, cause_category, crew_notes, started_at, est_restoration,
       customers_affected, x, y FROM ({OUTAGE_FEED_TRIAGE_SQL}) t WHERE reason IS NULL
"""

OUTAGE_FEED_QUARANTINE_SQL = f"""
SELECT poll_id, seq, reason FROM ({OUTAGE_FEED_TRIAGE_SQL}) t WHERE reason IS NOT NULL
"""


# Reference SQL (DuckDB) of the network feed: geometry classes and normalized rows.

def _esri_features_sql(valid_polls_only: bool) -> str:
    polls = ("WHERE poll_id IN (SELECT poll_id FROM pv GROUP BY poll_id HAVING bool_and(ok))"
             if valid_polls_only else "WHERE ok")
    return f"""
WITH pages AS (SELECT poll_id, page_offset, any_value(body) AS body FROM feeder_pages GROUP BY poll_id, page_offset),
pv AS (SELECT *, CASE WHEN coalesce(json_valid(body), false)
                      THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') ELSE false END AS ok
       FROM pages),
lists AS (SELECT poll_id, page_offset,
                 CASE WHEN ok THEN coalesce(json_extract(body, '$.features')::JSON[], []) ELSE [] END AS l
          FROM pv {polls})
SELECT poll_id, page_offset + i - 1 AS seq, f,
       CASE WHEN json_type(f, '$.geometry') IS NULL OR json_type(f, '$.geometry') = 'NULL' THEN NULL
            WHEN json_exists(f, '$.geometry.x') THEN 'Point'
            WHEN json_exists(f, '$.geometry.paths') AND json_array_length(f, '$.geometry.paths') = 1 THEN 'LineString'
            WHEN json_exists(f, '$.geometry.paths') THEN 'MultiLineString'
            WHEN json_exists(f, '$.geometry.rings') THEN 'Polygon'
            ELSE 'error' END AS geom_type
FROM (SELECT poll_id, page_offset, unnest(l) AS f, generate_subscripts(l, 1) AS i FROM lists) t
"""


def _esri_parts(key: str) -> str:
    return f"json_array_length(f, '$.geometry.{key}')"


ESRI_GEOMETRY_CONVERT_SQL = f"""
SELECT poll_id, seq, geom_type,
       CASE WHEN geom_type = 'Point' THEN 1
            WHEN geom_type IN ('LineString', 'MultiLineString') THEN {_esri_parts('paths')}
            WHEN geom_type = 'Polygon' THEN {_esri_parts('rings')} END::INTEGER AS n_parts,
       CASE WHEN geom_type = 'Point' THEN 1
            WHEN geom_type IN ('LineString', 'MultiLineString')
              THEN coalesce(list_sum(list_transform(json_extract(f, '$.geometry.paths')::JSON[],
                                                    lambda p: json_array_length(p))), 0)
            WHEN geom_type = 'Polygon'
              THEN coalesce(list_sum(list_transform(json_extract(f, '$.geometry.rings')::JSON[],
                                                    lambda p: json_array_length(p))), 0) END::INTEGER AS n_vertices
FROM ({_esri_features_sql(False)}) e
"""


def _attr_sql(key: str) -> tuple[str, str]:
    return f"json_type(f, '$.attributes.{key}')", f"(f ->> '$.attributes.{key}')"


def _esri_first(keys: list[str], which: int) -> str:
    def truthy(key):
        k, s = _attr_sql(key)
        return (f"(CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN false WHEN {k} = 'VARCHAR' THEN {s} <> '' "
                f"WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast({s} AS DOUBLE) <> 0 "
                f"WHEN {k} = 'BOOLEAN' THEN {s} = 'true' ELSE true END)")
    branches = " ".join(f"WHEN {truthy(k)} THEN {_attr_sql(k)[which]}" for k in keys[:-1])
    return f"(CASE {branches} ELSE {_attr_sql(keys[-1])[which]} END)"


def _feeder_rows_sql() -> str:
    def first(col, which):
        return _esri_first([col, col.upper()], which)
    id_kind, id_text = first("feeder_id", 0), first("feeder_id", 1)
    n_kind, n_text = first("customers_served", 0), first("customers_served", 1)
    return f"""
WITH e AS ({_esri_features_sql(True)}),
good AS (SELECT * FROM e WHERE poll_id NOT IN (SELECT poll_id FROM e WHERE geom_type = 'error')),
r AS (SELECT poll_id, seq, geom_type,
             CASE WHEN {id_kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                  THEN try_cast(try_cast({id_text} AS DECIMAL(38,0)) AS VARCHAR) ELSE {id_text} END AS feeder_id,
             {first("substation_id", 1)} AS substation_id, {first("voltage_class", 1)} AS voltage_class,
             {first("phase", 1)} AS phase, {n_kind} AS n_kind, {n_text} AS n_text,
             CASE WHEN geom_type = 'LineString' THEN
               list_transform(json_extract(f, '$.geometry.paths[0]')::DOUBLE[][],
                              lambda v: {{'x': v[1], 'y': v[2]}}) END AS geom
      FROM good),
c AS (SELECT *, CASE WHEN n_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                     THEN try_cast(round(try_cast(n_text AS DECIMAL(38,6))) AS INTEGER)
                     WHEN n_kind = 'VARCHAR' AND regexp_full_match(n_text, '[+-]?[0-9]+')
                     THEN try_cast(n_text AS INTEGER) END AS customers_served FROM r)
SELECT poll_id, seq, feeder_id, substation_id, voltage_class, phase, customers_served, geom FROM c
WHERE feeder_id IS NOT NULL AND feeder_id <> ''
  AND NOT (n_kind IS NOT NULL AND n_kind <> 'NULL' AND customers_served IS NULL)
  AND geom_type = 'LineString'
"""


FEEDER_FEED_NORMALIZE_SQL = _feeder_rows_sql()
