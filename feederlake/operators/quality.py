"""Data quality, privacy boundary and feed drift audits.

All audits are aggregates or anti-joins that return only the offending keys or
counts; nothing is collected. Orphan checks first reduce the child's foreign
keys to their distinct values, so a parent key referenced by a large share of
all child rows is one row in the anti-join.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.functions import json_values as jv
from feederlake.functions.geometry import coordinate_in_range, line_bounds
from feederlake.schemas import FEEDER_BANDS, OUTAGE_BANDS, PUBLIC_GRID
from feederlake.sources import feeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def constraint_check(layers: dict[str, DataFrame]) -> DataFrame:
    """(layer, key, rule) for duplicate keys, NULL required columns and orphaned foreign keys."""
    out = []
    for layer, key in schemas.STORED_LAYERS.items():
        df = layers[layer]
        k = F.col(key).cast("string").alias("key")
        dup = (df.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
               .select(F.lit(layer).alias("layer"), k, F.lit("duplicate_key").alias("rule")))
        out.append(dup)
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}"))
                                          for c in schemas.REQUIRED_COLUMNS[layer]]))
        out.append(df.select(F.lit(layer).alias("layer"), k, F.explode(nulls).alias("rule")))
    for child, col, parent, pkey in schemas.FOREIGN_KEYS:
        c = layers[child]
        fks = c.select(col).where(F.col(col).isNotNull()).distinct()
        missing = fks.join(layers[parent].select(F.col(pkey).alias(col)), col, "left_anti")
        key = schemas.STORED_LAYERS[child]
        out.append(c.select(key, col).join(missing, col, "left_semi")
                   .select(F.lit(child).alias("layer"), F.col(key).cast("string").alias("key"),
                           F.lit(f"orphan_{col}").alias("rule")))
    return _union(out).distinct()


def _point_ok(g: Column) -> Column:
    return coordinate_in_range(g["x"], g["y"])


def _rule_rows(layer: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate pass over `df`, unpivoted to (layer, rule, violations)."""
    counts = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in rules])
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations"))
                                for name, _ in rules])).alias("r")
    return counts.select(F.lit(layer).alias("layer"), pairs).select("layer", "r.rule", "r.violations")


def geometry_contract(layers: dict[str, DataFrame]) -> DataFrame:
    """(layer, rule, violations) for missing geometry, out-of-range coordinates and short lines."""
    out = []
    g = F.col("geom")
    for layer in schemas.STORED_LAYERS:
        if layer == "feeders":
            rules = [("missing", g.isNull()),
                     ("out_of_range", g.isNotNull() & F.exists(g, lambda p: ~_point_ok(p))),
                     ("too_few_vertices", g.isNotNull() & (F.size(g) < 2))]
        else:
            rules = [("missing", g.isNull()), ("out_of_range", g.isNotNull() & ~_point_ok(g))]
        out.append(_rule_rows(layer, layers[layer], rules))
    return _union(out)


def layer_stats(layers: dict[str, DataFrame]) -> DataFrame:
    """Feature count and bounding box of every stored layer."""
    out = []
    for layer in schemas.STORED_LAYERS:
        df = layers[layer]
        g = F.col("geom")
        if layer == "feeders":
            x0, y0, x1, y1 = line_bounds(g)
        else:
            x0, y0, x1, y1 = g["x"], g["y"], g["x"], g["y"]
        out.append(df.agg(F.count("*").cast("long").alias("n_features"),
                          F.min(x0).alias("xmin"), F.min(y0).alias("ymin"),
                          F.max(x1).alias("xmax"), F.max(y1).alias("ymax"))
                   .select(F.lit(layer).alias("layer"), "*"))
    return _union(out)


def null_profile(outages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column and id origin ('AGOL', 'OUT' or 'other')."""
    columns = columns or [f.name for f in schemas.OUTAGES.fields]
    origin = (F.when(F.col("outage_id").startswith("AGOL"), "AGOL")
              .when(F.col("outage_id").startswith("OUT"), "OUT").otherwise("other"))
    g = outages.groupBy(origin.alias("origin")).agg(
        F.count("*").alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_null"))
                                for c in columns])).alias("p")
    return g.select("origin", F.col("n_rows").cast("long"), pairs).select(
        "origin", "p.column_name", "n_rows", F.col("p.n_null").cast("long").alias("n_null"))


# ---------------------------------------------------------------------------
# Feed drift

# Expected attribute names of each feed and the spellings the sync accepts as fallbacks.
OUTAGE_FEED_EXPECTED = ["outage_id", "feeder_id", "status", "cause_category", "crew_notes", "started_at",
                        "est_restoration", "customers_affected"]
OUTAGE_FEED_FALLBACK = ["OUTAGE_ID", "OBJECTID", "FEEDER_ID", "CAUSE", "CUST_AFFECTED", "customer_affected"]
FEEDER_FEED_EXPECTED = ["feeder_id", "substation_id", "voltage_class", "phase", "customers_served"]
FEEDER_FEED_FALLBACK = [c.upper() for c in FEEDER_FEED_EXPECTED]


def feed_drift(features: DataFrame, fmt: str, expected: list[str], fallback: list[str]) -> DataFrame:
    """(field, json_type, role, n) over the attribute objects of a feed's features."""
    seen = (features.select(F.explode(feeds.attributes_map(fmt)).alias("field", "v"))
            .select("field", jv.json_type(F.col("v")).alias("json_type"))
            .groupBy("field", "json_type").agg(F.count("*").cast("long").alias("n")))
    spark = features.sparkSession
    exp = spark.createDataFrame([(f,) for f in expected], "field string")
    absent = (exp.join(seen.select("field").distinct(), "field", "left_anti")
              .select("field", F.lit("absent").alias("json_type"), F.lit(0).cast("long").alias("n")))
    allrows = seen.unionByName(absent)
    role = (F.when(F.col("field").isin(*expected), "expected")
            .when(F.col("field").isin(*fallback), "fallback").otherwise("unexpected"))
    return allrows.select("field", "json_type", role.alias("role"), "n")


# ---------------------------------------------------------------------------
# Privacy boundary

def _off_grid(v: Column, grid: float) -> Column:
    return F.abs(v - F.rint(v / F.lit(grid)) * F.lit(grid)) > F.lit(1e-9)


def layer_violations(df: DataFrame, layer: str, grid: float = PUBLIC_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    """How many rows of a public layer break each rule, one column per rule; one row, or one for each value of `by`.

    Rows are grouped by the layer's key first (counting rows and rule hits per key, combined map-side), and the totals
    add the rows of repeated keys.
    """
    bands = OUTAGE_BANDS if layer == "outages_public" else FEEDER_BANDS
    rules = [("bad_band", ~F.coalesce(F.col("customers_band").isin(*bands), F.lit(False)))]
    if layer == "outages_public":
        g = F.col("geom")
        rules = [("non_active", F.coalesce(F.col("status"), F.lit("")) != "active"),
                 ("off_grid", g.isNotNull() & (_off_grid(g["x"], grid) | _off_grid(g["y"], grid))),
                 *rules]
    per_key = df.groupBy(*by, schemas.PUBLIC_LAYERS[layer][0]).agg(
        F.count("*").alias("_n"), *[F.count_if(cond).alias(name) for name, cond in rules])
    return per_key.groupBy(*by).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name, _ in rules],
                                    F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("duplicate_key"))


def boundary_audit(published: dict[str, DataFrame], grid: float = PUBLIC_GRID,
                   layer_names: list[str] | None = None, spark=None) -> DataFrame:
    """(layer, rule, violations) for a publication; every count is 0 when it is safe to publish.

    Each layer is scanned once (see `layer_violations`). `layer_names` lists
    every layer of the publication when `published` holds only the layers still
    to audit (the others carried over unchanged from an audited version).
    """
    spark = spark or next(iter(published.values())).sparkSession
    rows = []
    for layer, allowed in schemas.PUBLIC_LAYERS.items():
        df = published.get(layer)
        if df is None:
            continue
        rows.append((layer, "columns", 0 if sorted(df.columns) == sorted(allowed) else 1))
        rows += [(layer, rule, int(n)) for rule, n in layer_violations(df, layer, grid).first().asDict().items()]
    extra = len([k for k in (layer_names or published) if k not in schemas.PUBLIC_LAYERS])
    rows.append(("publication", "extra_layer", extra))
    return spark.createDataFrame(rows, "layer string, rule string, violations long")


def audit_passes(audit: DataFrame) -> bool:
    """True when every audit count is 0 (one small aggregate row reaches the driver)."""
    return audit.agg(F.coalesce(F.max("violations"), F.lit(0)).alias("m")).first()["m"] == 0



# Reference SQL (DuckDB) of the per-origin missing-value profile.
NULL_PROFILE_SQL = """
WITH o AS (SELECT CASE WHEN starts_with(outage_id, 'AGOL') THEN 'AGOL' WHEN starts_with(outage_id, 'OUT') THEN 'OUT'
                       ELSE 'other' END AS origin, * FROM outages)
SELECT origin, c.column_name, count(*)::BIGINT AS n_rows,
       count_if(CASE c.column_name WHEN 'outage_id' THEN outage_id IS NULL WHEN 'feeder_id' THEN feeder_id IS NULL
                WHEN 'status' THEN status IS NULL WHEN 'cause_category' THEN cause_category IS NULL
                WHEN 'crew_notes' THEN crew_notes IS NULL WHEN 'started_at' THEN started_at IS NULL
                WHEN 'est_restoration' THEN est_restoration IS NULL WHEN 'restored_at' THEN restored_at IS NULL
                WHEN 'customers_affected' THEN customers_affected IS NULL ELSE geom IS NULL END)::BIGINT AS n_null
FROM o, (SELECT unnest(['outage_id', 'feeder_id', 'status', 'cause_category', 'crew_notes', 'started_at',
                        'est_restoration', 'restored_at', 'customers_affected', 'geom']) AS column_name) c
GROUP BY origin, c.column_name
"""

# Reference SQL (DuckDB) of the constraint check.
CONSTRAINT_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'substations' AS layer, substation_id AS key, 'duplicate_key' AS rule FROM substations
    GROUP BY substation_id HAVING count(*) > 1
  UNION ALL SELECT 'feeders', feeder_id, 'duplicate_key' FROM feeders GROUP BY feeder_id HAVING count(*) > 1
  UNION ALL SELECT 'devices', device_id, 'duplicate_key' FROM devices GROUP BY device_id HAVING count(*) > 1
  UNION ALL SELECT 'service_points', service_point_id, 'duplicate_key' FROM service_points
    GROUP BY service_point_id HAVING count(*) > 1
  UNION ALL SELECT 'outages', outage_id, 'duplicate_key' FROM outages GROUP BY outage_id HAVING count(*) > 1
  UNION ALL SELECT 'substations', substation_id, 'null_geom' FROM substations WHERE geom IS NULL
  UNION ALL SELECT 'feeders', feeder_id, 'null_geom' FROM feeders WHERE geom IS NULL
  UNION ALL SELECT 'feeders', feeder_id, 'null_last_edited' FROM feeders WHERE last_edited IS NULL
  UNION ALL SELECT 'devices', device_id, 'null_geom' FROM devices WHERE geom IS NULL
  UNION ALL SELECT 'service_points', service_point_id, 'null_geom' FROM service_points WHERE geom IS NULL
  UNION ALL SELECT 'outages', outage_id, 'null_geom' FROM outages WHERE geom IS NULL
  UNION ALL SELECT 'outages', outage_id, 'null_status' FROM outages WHERE status IS NULL
  UNION ALL SELECT 'outages', outage_id, 'null_started_at' FROM outages WHERE started_at IS NULL
  UNION ALL SELECT 'feeders', feeder_id, 'orphan_substation_id' FROM feeders
    WHERE substation_id IS NOT NULL AND substation_id NOT IN (SELECT substation_id FROM substations)
  UNION ALL SELECT 'devices', device_id, 'orphan_feeder_id' FROM devices
    WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM feeders)
  UNION ALL SELECT 'service_points', service_point_id, 'orphan_device_id' FROM service_points
    WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices)
  UNION ALL SELECT 'outages', outage_id, 'orphan_feeder_id' FROM outages
    WHERE feeder_id IS NOT NULL AND feeder_id NOT IN (SELECT feeder_id FROM feeders)
) t
"""

# Reference SQL (DuckDB) of the layer catalogue's counts and bounding boxes.
LAYER_STATS_SQL = """
SELECT 'substations' AS layer, count(*)::BIGINT AS n_features, min(geom.x) AS xmin, min(geom.y) AS ymin,
       max(geom.x) AS xmax, max(geom.y) AS ymax FROM substations
UNION ALL SELECT 'feeders', (SELECT count(*) FROM feeders)::BIGINT, min(p.x), min(p.y), max(p.x), max(p.y)
  FROM (SELECT unnest(geom) AS p FROM feeders) v
UNION ALL SELECT 'devices', count(*)::BIGINT, min(geom.x), min(geom.y), max(geom.x), max(geom.y) FROM devices
UNION ALL SELECT 'service_points', count(*)::BIGINT, min(geom.x), min(geom.y), max(geom.x), max(geom.y)
  FROM service_points
UNION ALL SELECT 'outages', count(*)::BIGINT, min(geom.x), min(geom.y), max(geom.x), max(geom.y) FROM outages
"""


def _range_sql(x: str, y: str) -> str:
    return (f"(isnan({x}) OR isnan({y}) OR isinf({x}) OR isinf({y}) OR abs({x}) > 180 OR abs({y}) > 90)")


# Reference SQL (DuckDB) of the geometry contract.
GEOMETRY_CONTRACT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS layer, 'missing' AS rule, count_if(geom IS NULL)::BIGINT AS violations FROM {t}\n"
     f"UNION ALL SELECT '{t}', 'out_of_range', count_if(geom IS NOT NULL AND {_range_sql('geom.x', 'geom.y')})::BIGINT"
     f" FROM {t}" for t in ("substations", "devices", "service_points", "outages")]
    + ["SELECT 'feeders', 'missing', count_if(geom IS NULL)::BIGINT FROM feeders",
       "SELECT 'feeders', 'out_of_range', count_if(geom IS NOT NULL AND "
       f"list_bool_or(list_transform(geom, lambda p: {_range_sql('p.x', 'p.y')})))::BIGINT FROM feeders",
       "SELECT 'feeders', 'too_few_vertices', count_if(geom IS NOT NULL AND len(geom) < 2)::BIGINT FROM feeders"])
