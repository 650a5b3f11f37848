"""Merging feed batches into the stored tables.

Row-by-row upserts in feed order are rewritten as one grouped aggregate over
the union of the stored rows and the feed rows, ordered by `(poll_id, seq)`,
with stored rows ranked below every feed row:

* columns an upsert overwrites take the value of the key's *last* row
  (`max_by`), NULLs included;
* columns it only sets on insert take the *first* row's value (`min_by`), which
  is the stored one whenever the key was stored;
* columns it coalesces take the last non-NULL value (`max_by` over an
  ordering that is NULL where the value is NULL), falling back to the stored.

Because this is a lattice merge on an order key, applying polls one at a
time, in any grouping, or all at once gives the same table; the sync run and
the stream rely on that. The aggregate combines map-side, so a key repeated
in every poll costs one partial row per task, and no join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake.schemas import AS_OF, geom_meta
from feederlake.sources.layers import flatten_point

_MIN = -(2 ** 63)

# Outage columns a matching upsert overwrites, NULLs included, and those it keeps.
OUTAGE_OVERWRITE = ["status", "cause_category", "crew_notes", "est_restoration", "customers_affected",
                    "x", "y"]
OUTAGE_KEEP = ["feeder_id", "started_at", "restored_at"]

# Feeder columns a matching upsert sets only from non-NULL feed values.
FEEDER_COALESCE = ["substation_id", "voltage_class", "phase", "customers_served"]

OUTAGE_COLUMNS = ["outage_id", "feeder_id", "status", "cause_category", "crew_notes", "started_at",
                  "est_restoration", "restored_at", "customers_affected", "x", "y"]
FEEDER_COLUMNS = ["feeder_id", "substation_id", "voltage_class", "phase", "customers_served",
                  "last_edited", "geom"]


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def feed_order() -> Column:
    return F.struct(F.col("poll_id").cast("long").alias("p"), F.col("seq").cast("long").alias("s"))


def stored_order() -> Column:
    return F.struct(F.lit(_MIN).alias("p"), F.lit(_MIN).alias("s"))


def _unstruct(df: DataFrame, *structs: str) -> DataFrame:
    cols = [c for c in df.columns if c not in structs]
    for s in structs:
        cols += [F.col(f"{s}.{f}").alias(f) for f in df.schema[s].dataType.fieldNames()]
    return df.select(*cols)


# ---------------------------------------------------------------------------
# Collapsing repeated keys within a feed

def outage_feed_collapse(normalized: DataFrame) -> DataFrame:
    """One row per outage_id: insert-only columns from its first row, the rest from its last."""
    o = feed_order()
    out = (normalized.groupBy("outage_id").agg(
        F.min_by(F.struct(F.col("feeder_id").alias("first_feeder_id"),
                          F.col("started_at").alias("first_started_at")), o).alias("first"),
        F.max_by(F.struct(*OUTAGE_OVERWRITE), o).alias("last"),
        F.count("*").alias("n_features")))
    return _unstruct(out, "first", "last").select(
        "outage_id", "first_feeder_id", "first_started_at", *OUTAGE_OVERWRITE, "n_features")


def feeder_feed_collapse(normalized: DataFrame) -> DataFrame:
    """One row per feeder_id: last non-NULL value per coalesced column, last line."""
    o = feed_order()
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in FEEDER_COALESCE]
    out = normalized.groupBy("feeder_id").agg(
        *aggs, F.max_by(F.col("geom"), o).alias("geom"), F.count("*").alias("n_features"))
    return out.select("feeder_id", *FEEDER_COALESCE,
                      F.col("geom").alias("geom", metadata=geom_meta("LineString")), "n_features")


# ---------------------------------------------------------------------------
# Lattice state: stored rows plus the order key of the row that set each group

def outage_state(current: DataFrame) -> DataFrame:
    """Stored outages as merge state: both column groups set at the lowest order."""
    flat = flatten_point(current.select(
        "outage_id", *OUTAGE_KEEP, *[c for c in OUTAGE_OVERWRITE if c not in ("x", "y")], "geom"))
    return flat.select("outage_id", stored_order().alias("keep_o"), F.struct(*OUTAGE_KEEP).alias("keep"),
                       stored_order().alias("over_o"), F.struct(*OUTAGE_OVERWRITE).alias("over"))


def outage_feed_state(feed: DataFrame, now: Column) -> DataFrame:
    """Normalized outage feed rows as merge state, each at its (poll_id, seq) order."""
    return feed.select(
        "outage_id", feed_order().alias("keep_o"),
        F.struct(F.col("feeder_id"), F.coalesce(F.col("started_at"), now).alias("started_at"),
                 F.lit(None).cast("timestamp").alias("restored_at")).alias("keep"),
        feed_order().alias("over_o"), F.struct(*OUTAGE_OVERWRITE).alias("over"))


def merge_outage_state(*frames: DataFrame) -> DataFrame:
    """Combine outage merge states: first `keep`, last `over`, per outage_id."""
    return _all_rows(frames).groupBy("outage_id").agg(*[c.alias(n) for n, c in _outage_aggregates().items()])


def _outage_aggregates() -> dict[str, Column]:
    return {"keep_o": F.min("keep_o"), "keep": F.min_by("keep", "keep_o"), "over_o": F.max("over_o"), "over": F.max_by("over", "over_o")}


def _all_rows(frames: tuple[DataFrame, ...]) -> DataFrame:
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows


def _after_each_poll(rows: DataFrame, key: str, poll: Column, aggregates: dict[str, Column]) -> DataFrame:
    """The merge state that every poll leaves of the keys it names, with `since`, that poll, and `until`, the next such poll.

    A stored row is the state since the lowest number. Without a next poll, `until` is NULL.
    """
    each = rows.repartition(key).groupBy(key, poll.alias("since")).agg(*[c.alias(n) for n, c in aggregates.items()])
    polls = Window.partitionBy(key).orderBy("since")
    so_far = polls.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return each.select(key, "since", F.lead("since").over(polls).alias("until"), *[c.over(so_far).alias(n) for n, c in aggregates.items()])


def outages_after_each_poll(current: DataFrame, feed: DataFrame) -> DataFrame:
    """The outages as every poll leaves them: the stored schema, with `since` and `until` (see `_after_each_poll`).

    Those rows of which a poll lies from `since` to before `until` are the table that `outage_upsert` of all polls up to
    that one gives. Each feed row carries its run's now in `run_at`.
    """
    rows = _all_rows((outage_state(current), outage_feed_state(feed, F.col("run_at"))))
    states = _after_each_poll(rows, "outage_id", F.col("over_o.p"), _outage_aggregates())
    return outages_table(_unstruct(states.drop("keep_o", "over_o"), "keep", "over"), "since", "until")


def outage_state_flat(state: DataFrame) -> DataFrame:
    """Merge state as a flat outage frame (geometry in x and y)."""
    return _as_table(_unstruct(state.select("outage_id", "keep", "over"), "keep", "over"))


def _as_table(flat: DataFrame) -> DataFrame:
    return flat.select(*OUTAGE_COLUMNS)


def outage_upsert(current: DataFrame, feed: DataFrame, as_of: dt.datetime | Column = AS_OF,
                  now_col: str | None = None) -> DataFrame:
    """Merge accepted outage feed rows into the outage table.

    `current` is the stored table (geometry as `geom`); `feed` holds
    normalized rows (poll_id, seq, outage columns, x, y). New keys take the
    first row's feeder_id and started_at (or the run's now when NULL); known
    keys keep feeder_id, started_at and restored_at and take every other
    column from their last feed row, NULLs included. The result has geometry
    flattened into x and y. With `now_col`, each feed row carries its own
    run's now in that column instead of the single `as_of`.
    """
    now = F.col(now_col) if now_col else _ts(as_of)
    return outage_state_flat(merge_outage_state(outage_state(current), outage_feed_state(feed, now)))


def _outage_rows(current: DataFrame, feed: DataFrame, now: Column) -> DataFrame:
    return outage_state(current).unionByName(outage_feed_state(feed, now))


def outage_insert_new(current: DataFrame, feed: DataFrame,
                      as_of: dt.datetime | Column = AS_OF) -> DataFrame:
    """Append feed outages with unseen keys; the first feature of a new key wins."""
    rows = _outage_rows(current, feed, _ts(as_of))
    merged = (rows.select("outage_id", F.col("keep_o").alias("o"), F.struct("keep", "over").alias("r"))
              .groupBy("outage_id").agg(F.min_by("r", "o").alias("r")))
    return _as_table(_unstruct(merged.select("outage_id", "r.keep", "r.over"), "keep", "over"))


def outage_restore(current: DataFrame, ids: DataFrame, as_of: dt.datetime | Column = AS_OF) -> DataFrame:
    """Move the given active outages to 'restored' and stamp restored_at.

    Rows not in `ids`, and rows in it that are not exactly 'active', keep all
    their values.
    """
    hits = ids.select("outage_id").distinct().withColumn("_hit", F.lit(True))
    joined = flatten_point(current).join(hits, "outage_id", "left")
    flip = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("status") == "active")
    return joined.select(
        "outage_id", "feeder_id",
        F.when(flip, F.lit("restored")).otherwise(F.col("status")).alias("status"),
        "cause_category", "crew_notes", "started_at", "est_restoration",
        F.when(flip, _ts(as_of)).otherwise(F.col("restored_at")).alias("restored_at"),
        "customers_affected", "x", "y")


def feeder_state(current: DataFrame) -> DataFrame:
    """Stored feeders (one row per key) as merge state at the lowest order."""
    o = stored_order()
    return current.select("feeder_id", *[F.struct(o.alias("o"), F.col(c).alias("v")).alias(c) for c in FEEDER_COALESCE],
                          F.struct(o.alias("o"), F.col("last_edited").alias("t"), F.col("geom").alias("g")).alias("line"))


def feeder_feed_state(feed: DataFrame, now: Column) -> DataFrame:
    """Normalized feeder feed rows as merge state; NULL values carry no order."""
    o = feed_order()
    return feed.select(
        "feeder_id",
        *[F.when(F.col(c).isNotNull(), F.struct(o.alias("o"), F.col(c).alias("v"))).alias(c) for c in FEEDER_COALESCE],
        F.struct(o.alias("o"), now.alias("t"), F.col("geom").alias("g")).alias("line"))


def merge_feeder_state(*frames: DataFrame) -> DataFrame:
    """Combine feeder merge states: last non-NULL per coalesced column, last line.

    A stored NULL is kept as a value at the lowest order, so it is replaced by
    any non-NULL feed value and otherwise stays NULL.
    """
    return _all_rows(frames).groupBy("feeder_id").agg(*[c.alias(n) for n, c in _feeder_aggregates().items()])


def _feeder_aggregates() -> dict[str, Column]:
    return {c: F.max(c) for c in [*FEEDER_COALESCE, "line"]}


def feeders_after_each_poll(current: DataFrame, feed: DataFrame) -> DataFrame:
    """The feeders as every poll leaves them, as `outages_after_each_poll` has the outages."""
    rows = _all_rows((feeder_state(current), feeder_feed_state(feed, F.col("run_at"))))
    return feeder_state_table(_after_each_poll(rows, "feeder_id", F.col("line.o.p"), _feeder_aggregates()), "since", "until")


def feeder_state_table(state: DataFrame, *also: str) -> DataFrame:
    """Merge state as a feeders table, and further columns of it."""
    return state.select(*also, "feeder_id", *[F.col(f"{c}.v").alias(c) for c in FEEDER_COALESCE],
                        F.col("line.t").alias("last_edited"),
                        F.col("line.g").alias("geom", metadata=geom_meta("LineString")))


def feeder_upsert(current: DataFrame, feed: DataFrame, as_of: dt.datetime | Column = AS_OF,
                  now_col: str | None = None) -> DataFrame:
    """Merge accepted network feed rows into the feeders table.

    `current` must hold one row per feeder_id (see `latest_feeders`). Matching
    keys take non-NULL feed values for the coalesced columns, the last feed
    line, and last_edited = the run's now; new keys take the feed values.
    """
    now = F.col(now_col) if now_col else _ts(as_of)
    return feeder_state_table(merge_feeder_state(feeder_state(current), feeder_feed_state(feed, now)))


def outages_table(flat: DataFrame, *also: str) -> DataFrame:
    """A flattened outage frame back in the stored schema, with a point `geom`, and further columns of it."""
    return flat.select(
        *also,
        "outage_id", "feeder_id", "status", "cause_category", "crew_notes", "started_at",
        "est_restoration", "restored_at", "customers_affected",
        F.struct(F.col("x"), F.col("y")).alias("geom", metadata=geom_meta("Point")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), built on the normalized outage feed of `normalize`,
# written as the full outer join a row-by-row reading suggests.

def _collapse_sql(normalized_sql: str) -> str:
    order = "(poll_id * 10000000 + seq)"
    return f"""
SELECT outage_id, arg_min_null(feeder_id, {order}) AS first_feeder_id, arg_min_null(started_at, {order}) AS first_started_at,
       arg_max_null(status, {order}) AS status, arg_max_null(cause_category, {order}) AS cause_category,
       arg_max_null(crew_notes, {order}) AS crew_notes, arg_max_null(est_restoration, {order}) AS est_restoration,
       arg_max_null(customers_affected, {order}) AS customers_affected, arg_max_null(x, {order}) AS x,
       arg_max_null(y, {order}) AS y, count(*)::BIGINT AS n_features
FROM ({normalized_sql}) n GROUP BY outage_id
"""


def _upsert_sql(normalized_sql: str) -> str:
    return f"""
WITH b AS ({_collapse_sql(normalized_sql)}), c AS (SELECT DISTINCT * FROM outages)
SELECT coalesce(c.outage_id, b.outage_id) AS outage_id,
       CASE WHEN c.outage_id IS NOT NULL THEN c.feeder_id ELSE b.first_feeder_id END AS feeder_id,
       CASE WHEN b.outage_id IS NOT NULL THEN b.status ELSE c.status END AS status,
       CASE WHEN b.outage_id IS NOT NULL THEN b.cause_category ELSE c.cause_category END AS cause_category,
       CASE WHEN b.outage_id IS NOT NULL THEN b.crew_notes ELSE c.crew_notes END AS crew_notes,
       CASE WHEN c.outage_id IS NOT NULL THEN c.started_at
            ELSE coalesce(b.first_started_at, TIMESTAMPTZ '2026-12-01 00:00:00+00') END AS started_at,
       CASE WHEN b.outage_id IS NOT NULL THEN b.est_restoration ELSE c.est_restoration END AS est_restoration,
       c.restored_at AS restored_at,
       CASE WHEN b.outage_id IS NOT NULL THEN b.customers_affected ELSE c.customers_affected END AS customers_affected,
       CASE WHEN b.outage_id IS NOT NULL THEN b.x ELSE c.geom.x END AS x,
       CASE WHEN b.outage_id IS NOT NULL THEN b.y ELSE c.geom.y END AS y
FROM c FULL OUTER JOIN b ON c.outage_id = b.outage_id
"""


def _insert_new_sql(normalized_sql: str) -> str:
    order = "(poll_id * 10000000 + seq)"
    return f"""
WITH c AS (SELECT DISTINCT * FROM outages),
first AS (SELECT outage_id, arg_min_null(n, {order}) AS r FROM ({normalized_sql}) n
          WHERE outage_id NOT IN (SELECT outage_id FROM c) GROUP BY outage_id)
SELECT outage_id, feeder_id, status, cause_category, crew_notes, started_at, est_restoration, restored_at,
       customers_affected, geom.x AS x, geom.y AS y FROM c
UNION ALL
SELECT outage_id, r.feeder_id, r.status, r.cause_category, r.crew_notes,
       coalesce(r.started_at, TIMESTAMPTZ '2026-12-01 00:00:00+00'), r.est_restoration, NULL, r.customers_affected,
       r.x, r.y FROM first
"""


def _reference_sql():
    from feederlake.operators.normalize import OUTAGE_FEED_NORMALIZE_SQL
    return (_collapse_sql(OUTAGE_FEED_NORMALIZE_SQL), _upsert_sql(OUTAGE_FEED_NORMALIZE_SQL),
            _insert_new_sql(OUTAGE_FEED_NORMALIZE_SQL))


OUTAGE_FEED_COLLAPSE_SQL, OUTAGE_UPSERT_SQL, OUTAGE_INSERT_NEW_SQL = _reference_sql()


def _changeset_sql(upsert_sql: str) -> str:
    band = ("CASE WHEN customers_affected < 50 THEN 'under_50' WHEN customers_affected < 250 THEN '50_250' "
            "ELSE 'over_250' END")
    snap = "round_even({v} / 2e-3, 0) * 2e-3 + 0.0"
    cols = "status, cause_category, started_at, est_restoration, band, x, y"
    return f"""
WITH u AS ({upsert_sql}),
new AS (SELECT outage_id, status, cause_category, started_at, est_restoration, {band} AS band,
               {snap.format(v='x')} AS x, {snap.format(v='y')} AS y FROM u WHERE status = 'active'),
old AS (SELECT outage_id, status, cause_category, started_at, est_restoration, {band} AS band,
               {snap.format(v='geom.x')} AS x, {snap.format(v='geom.y')} AS y
        FROM (SELECT DISTINCT * FROM outages) o WHERE status = 'active')
SELECT coalesce(o.outage_id, n.outage_id) AS outage_id,
       CASE WHEN o.outage_id IS NULL THEN 'added' WHEN n.outage_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n ON o.outage_id = n.outage_id
WHERE o.outage_id IS NULL OR n.outage_id IS NULL
   OR (o.status, o.cause_category, o.started_at, o.est_restoration, o.band, o.x, o.y)
      IS DISTINCT FROM (n.status, n.cause_category, n.started_at, n.est_restoration, n.band, n.x, n.y)
"""


PUBLIC_CHANGESET_SQL = _changeset_sql(OUTAGE_UPSERT_SQL)


def _feeder_collapse_sql(normalized_sql: str) -> str:
    order = "(poll_id * 10000000 + seq)"
    last_non_null = ", ".join(f"arg_max({c}, {order}) AS {c}" for c in FEEDER_COALESCE)
    return f"""
SELECT feeder_id, {last_non_null}, arg_max_null(geom, {order}) AS geom, count(*)::BIGINT AS n_features
FROM ({normalized_sql}) n GROUP BY feeder_id
"""


def _feeder_upsert_sql(normalized_sql: str) -> str:
    kept = ", ".join(f"coalesce(b.{c}, c.{c}) AS {c}" for c in FEEDER_COALESCE)
    return f"""
WITH b AS ({_feeder_collapse_sql(normalized_sql)}),
c AS (SELECT * FROM feeders QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY last_edited DESC) = 1)
SELECT coalesce(c.feeder_id, b.feeder_id) AS feeder_id, {kept},
       CASE WHEN b.feeder_id IS NOT NULL THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' ELSE c.last_edited END
         AS last_edited,
       CASE WHEN b.feeder_id IS NOT NULL THEN b.geom ELSE c.geom END AS geom
FROM c FULL OUTER JOIN b ON c.feeder_id = b.feeder_id
"""


def _feeder_reference_sql():
    from feederlake.operators.normalize import FEEDER_FEED_NORMALIZE_SQL
    return _feeder_collapse_sql(FEEDER_FEED_NORMALIZE_SQL), _feeder_upsert_sql(FEEDER_FEED_NORMALIZE_SQL)


FEEDER_FEED_COLLAPSE_SQL, FEEDER_UPSERT_SQL = _feeder_reference_sql()


# Reference SQL (DuckDB) of restoring active outages whose estimate passed two hours before as_of.
OUTAGE_RESTORE_SQL = """
WITH c AS (SELECT DISTINCT * FROM outages),
hit AS (SELECT *, status = 'active' AND est_restoration < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 2 HOUR
                  AS flip FROM c)
SELECT outage_id, feeder_id, CASE WHEN flip THEN 'restored' ELSE status END AS status, cause_category, crew_notes,
       started_at, est_restoration,
       CASE WHEN flip THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' ELSE restored_at END AS restored_at,
       customers_affected, geom.x AS x, geom.y AS y
FROM hit
"""


def _invalidation_sql(upsert_sql: str) -> str:
    band = ("CASE WHEN customers_affected < 50 THEN 'under_50' WHEN customers_affected < 250 THEN '50_250' "
            "ELSE 'over_250' END")
    snap = "round_even({v} / 2e-3, 0) * 2e-3 + 0.0"
    tile = ("least(greatest(floor((lon + 180) / 360 * pow(2, z)), 0), pow(2, z) - 1)::INTEGER AS x, "
            "least(greatest(floor((1 - ln(tan(radians(least(greatest(lat, -85.0511), 85.0511))) + "
            "1 / cos(radians(least(greatest(lat, -85.0511), 85.0511)))) / pi()) / 2 * pow(2, z)), 0), "
            "pow(2, z) - 1)::INTEGER AS y")
    return f"""
WITH u AS ({upsert_sql}),
new AS (SELECT outage_id, status, cause_category, started_at, est_restoration, {band} AS band,
               {snap.format(v='x')} AS x, {snap.format(v='y')} AS y FROM u WHERE status = 'active'),
old AS (SELECT outage_id, status, cause_category, started_at, est_restoration, {band} AS band,
               {snap.format(v='geom.x')} AS x, {snap.format(v='geom.y')} AS y
        FROM (SELECT DISTINCT * FROM outages) o WHERE status = 'active'),
d AS (SELECT o.x AS ox, o.y AS oy, n.x AS nx, n.y AS ny
      FROM old o FULL OUTER JOIN new n ON o.outage_id = n.outage_id
      WHERE o.outage_id IS NULL OR n.outage_id IS NULL
         OR (o.status, o.cause_category, o.started_at, o.est_restoration, o.band, o.x, o.y)
            IS DISTINCT FROM (n.status, n.cause_category, n.started_at, n.est_restoration, n.band, n.x, n.y)),
p AS (SELECT ox AS lon, oy AS lat FROM d WHERE ox IS NOT NULL UNION ALL SELECT nx, ny FROM d WHERE nx IS NOT NULL)
SELECT DISTINCT z::INTEGER AS z, {tile} FROM p, (SELECT unnest(range(7, 17)) AS z) zz
"""


TILE_INVALIDATION_SQL = _invalidation_sql(OUTAGE_UPSERT_SQL)
