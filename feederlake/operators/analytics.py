"""Outage analytics: the analyst report, the operations dashboard and network rollups.

Aggregations that join outages to feeders first pre-aggregate outages per
feeder (and cause), then join the much smaller result to the one-row-per-
feeder table. A hot feeder holding a large share of all outages therefore
becomes one partial row per task before any shuffle on feeder_id, instead of
one skewed join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.functions.labels import (
    SEV_COLOR_HIGH, SEV_COLOR_MEDIUM, SEV_COLOR_OTHER, SEV_COLOR_OVERDUE, severity)
from feederlake.operators.sequence import global_row_number
from feederlake.schemas import AS_OF
from feederlake.sources.layers import distinct_outages, distinct_service_points, latest_feeders

_MINUTE_US = 60_000_000


def active(outages: DataFrame) -> DataFrame:
    """Distinct outages whose status is exactly 'active' (case and white space count).

    Filtering before deduplicating is exact (rows sharing an outage_id are
    copies) and lets the status predicate reach the Parquet scan.
    """
    return distinct_outages(outages.where(F.col("status") == "active"))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("long")


# ---------------------------------------------------------------------------
# Analyst report

def outage_feeder_join(outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Outages with their feeder's voltage class; outages with no matching feeder drop out."""
    f = latest_feeders(feeders.select("feeder_id", "voltage_class", "last_edited")).select("feeder_id", "voltage_class")
    return (distinct_outages(outages)
            .select("outage_id", "feeder_id", "status", "cause_category", "customers_affected", "started_at")
            .join(f, "feeder_id", "inner")
            .select("outage_id", "status", "cause_category", "customers_affected", "started_at", "voltage_class"))


def _active_per_feeder(outages: DataFrame, by: list[str]) -> DataFrame:
    """Active outages pre-aggregated per feeder_id and `by`."""
    return (active(outages.where(F.col("feeder_id").isNotNull()))
            .groupBy("feeder_id", *by)
            .agg(F.count("*").alias("n"),
                 F.sum("customers_affected").alias("s"),
                 F.count("customers_affected").alias("k")))


def _feeder_keys(feeders: DataFrame, cols: list[str]) -> DataFrame:
    if not cols:
        return feeders.select("feeder_id").distinct()
    return latest_feeders(feeders.select("feeder_id", "last_edited", *cols)).select("feeder_id", *cols)


def _rounded_quotient() -> Column:
    """s / k in whole numbers, halves to even; a decimal quotient would be rounded twice."""
    whole, rest = F.expr("CAST((s - pmod(s, k)) DIV k AS BIGINT)"), F.expr("2 * pmod(s, k)")
    up = (rest > F.col("k")) | ((rest == F.col("k")) & (whole % 2 != 0))
    return whole + up.cast("long")


def cause_summary(outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Per cause over active outages with a known feeder: count, customers, rounded mean, missing.

    The mean rounds half to even and is NULL for a group with no counts; the
    customers sum of such a group is 0.
    """
    per = _active_per_feeder(outages, ["cause_category"]).join(_feeder_keys(feeders, []), "feeder_id", "left_semi")
    g = per.groupBy("cause_category").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("k").alias("k"))
    return g.select(
        "cause_category",
        F.col("n").cast("long").alias("n"),
        F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("customers"),
        F.when(F.col("k") > 0, _rounded_quotient()).alias("mean_customers"),
        (F.col("n") - F.col("k")).cast("long").alias("n_missing"),
    )


def cause_summary_sorted(summary: DataFrame) -> DataFrame:
    """The report order: customers descending, then cause ascending with NULL last."""
    return summary.orderBy(F.desc("customers"), F.asc_nulls_last("cause_category"))


def voltage_exposure(outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Per feeder voltage class (exact text): active outages and customers out."""
    per = _active_per_feeder(outages, []).join(_feeder_keys(feeders, ["voltage_class"]), "feeder_id", "inner")
    return per.groupBy("voltage_class").agg(
        F.sum("n").cast("long").alias("active_outages"), _sum0("s").alias("customers_out"))


def substation_rollup(outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Active outages rolled up to substations: feeders out, outages and customers."""
    per = _active_per_feeder(outages, []).join(_feeder_keys(feeders, ["substation_id"]), "feeder_id", "inner")
    return per.groupBy("substation_id").agg(
        F.count("*").cast("long").alias("feeders_out"),
        F.sum("n").cast("long").alias("active_outages"),
        _sum0("s").alias("customers_out"))


def feeder_outage_counts(outages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Per feeder: outages of any status, active ones, customer interruptions and their ratio."""
    per = (distinct_outages(outages).where(F.col("feeder_id").isNotNull())
           .groupBy("feeder_id")
           .agg(F.count("*").alias("outages"),
                F.count_if(F.col("status") == "active").alias("active_outages"),
                F.sum("customers_affected").alias("ci")))
    f = latest_feeders(feeders.select("feeder_id", "customers_served", "last_edited"))
    j = f.join(per, "feeder_id", "left")
    ci = F.coalesce(F.col("ci"), F.lit(0)).cast("long")
    return j.select(
        "feeder_id",
        F.coalesce(F.col("outages"), F.lit(0)).cast("long").alias("outages"),
        F.coalesce(F.col("active_outages"), F.lit(0)).cast("long").alias("active_outages"),
        ci.alias("customer_interruptions"),
        "customers_served",
        F.when(F.col("customers_served").isNull() | (F.col("customers_served") == 0), F.lit(None).cast("double"))
         .otherwise(ci.cast("double") / F.col("customers_served")).alias("interruption_ratio"))


def storm_hot_feeders(outages: DataFrame, n: int = 10) -> DataFrame:
    """The top `n` feeders by customers out in active outages (a top-k report)."""
    per = (active(outages.where(F.col("feeder_id").isNotNull()))
           .groupBy("feeder_id")
           .agg(F.count("*").alias("active_outages"), _sum0("customers_affected").alias("customers_out")))
    order = [F.desc("customers_out"), F.desc("active_outages"), F.asc("feeder_id")]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "feeder_id", F.col("active_outages").cast("long"), "customers_out")


def affected_service_points(outages: DataFrame, devices: DataFrame, service_points: DataFrame) -> DataFrame:
    """Per feeder with an active outage: service points and distinct accounts on its devices.

    Service points are reduced per device before they meet the devices table:
    a count of distinct points per device, and the distinct (device, account)
    pairs. A device carrying a large share of all points (streetlights under one
    account) becomes a single row, so neither join is skewed.
    """
    hot = (active(outages.where(F.col("feeder_id").isNotNull()))
           .groupBy("feeder_id").agg(F.count("*").cast("long").alias("active_outages")))
    dev = devices.select("device_id", "feeder_id").where(F.col("feeder_id").isNotNull()) \
        .join(hot.select("feeder_id"), "feeder_id", "left_semi")
    sp = distinct_service_points(service_points.select("service_point_id", "device_id", "account_number"))
    points = sp.groupBy("device_id").agg(F.count("*").alias("points"))
    accounts = (sp.where(F.col("account_number").isNotNull())
                .select("device_id", "account_number").distinct())
    pts_per_feeder = points.join(dev, "device_id").groupBy("feeder_id").agg(F.sum("points").alias("service_points"))
    acc_per_feeder = (accounts.join(dev, "device_id").select("feeder_id", "account_number").distinct()
                      .groupBy("feeder_id").agg(F.count("*").alias("accounts")))
    return (hot.join(pts_per_feeder, "feeder_id", "left").join(acc_per_feeder, "feeder_id", "left")
            .select("feeder_id", "active_outages",
                    F.coalesce(F.col("service_points"), F.lit(0)).cast("long").alias("service_points"),
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts")))


# ---------------------------------------------------------------------------
# Operations dashboard

def outage_kpis(outages: DataFrame) -> DataFrame:
    """One row: active outages, customers affected and the largest outage."""
    return active(outages).agg(
        F.count("*").cast("long").alias("active_outages"),
        _sum0("customers_affected").alias("customers_affected"),
        F.max("customers_affected").cast("int").alias("largest_outage"))


def outage_kpis_from_enriched(enriched: DataFrame) -> DataFrame:
    """The three indicators from an already enriched (active, distinct) set."""
    return enriched.agg(
        F.count("*").cast("long").alias("active_outages"),
        _sum0("customers_affected").alias("customers_affected"),
        F.max("customers_affected").cast("int").alias("largest_outage"))


def outages_by_cause(outages: DataFrame) -> DataFrame:
    """Active outage count per cause (exact text, NULL its own group)."""
    return active(outages).groupBy("cause_category").agg(F.count("*").cast("long").alias("n"))


def eta_minutes(est: Column, as_of: dt.datetime | Column) -> Column:
    """Minutes from `as_of` to `est`, plus one half, rounded down (integer arithmetic)."""
    now = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    d = F.unix_micros(est) - F.unix_micros(now) + F.lit(_MINUTE_US // 2)
    return ((d - F.pmod(d, F.lit(_MINUTE_US))) / F.lit(_MINUTE_US)).cast("int")


def outage_enrich(outages: DataFrame, as_of: dt.datetime | Column = AS_OF) -> DataFrame:
    """Active outages with severity, minutes to estimated restoration and an overdue flag."""
    eta = eta_minutes(F.col("est_restoration"), as_of)
    return active(outages).select(
        "outage_id", "cause_category", "customers_affected", "crew_notes",
        severity(F.col("customers_affected")).alias("severity"),
        eta.alias("eta_minutes"),
    ).withColumn("overdue", F.when(F.col("eta_minutes") < 0, 1).otherwise(0).cast("int"))


def crew_row_format(enriched: DataFrame) -> DataFrame:
    """Crew list display fields: colour, label, title and body text."""
    overdue = F.col("overdue") == 1
    color = (F.when(overdue, SEV_COLOR_OVERDUE)
             .when(F.col("severity") == "High", SEV_COLOR_HIGH)
             .when(F.col("severity") == "Medium", SEV_COLOR_MEDIUM)
             .otherwise(SEV_COLOR_OTHER))
    label = F.concat(F.col("severity"), F.when(overdue, F.lit(" (overdue)")).otherwise(F.lit("")))

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    title = F.concat(text("outage_id"), F.lit(" — "), text("cause_category"))
    body = F.concat(text("crew_notes"), F.lit("\n"), F.lit("Customers affected: "), text("customers_affected"),
                    F.lit("   "), F.lit("ETA: "), text("eta_minutes"), F.lit(" min"))
    return enriched.select("outage_id", "severity", "overdue", color.alias("sev_color"),
                           label.alias("sev_label"), title.alias("title"), body.alias("body"))


def crew_list(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Active outages ranked by customers affected (NULLs last), ties by outage_id.

    The rank is a gapless global row number computed without a single-
    partition window (see `global_row_number`). With `limit`, only the top
    rows are kept, as a top-k.
    """
    order = [F.col("customers_affected").desc_nulls_last(), F.col("outage_id").asc()]
    cols = ["outage_id", "customers_affected", "cause_category", "crew_notes", "eta_minutes", "overdue"]
    if limit is not None:
        top = enriched.orderBy(*order).limit(limit)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)
    ranked = global_row_number(enriched.select(*cols), order, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *cols)


def restoration_durations(outages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cause, minutes from start to restoration over restored outages.

    Counts distinct outages whose status is exactly 'restored' and whose
    restored_at is set and not before started_at. The median is approximate
    (bounded memory per group, like every aggregate here); the mean is exact.
    """
    minutes = (F.unix_micros("restored_at") - F.unix_micros("started_at")) / F.lit(_MINUTE_US)
    done = (distinct_outages(outages)
            .where((F.col("status") == "restored") & F.col("restored_at").isNotNull()
                   & (F.col("restored_at") >= F.col("started_at")))
            .select("cause_category", minutes.alias("minutes")))
    return done.groupBy("cause_category").agg(
        F.count("*").cast("long").alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"))


def eta_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of eta_minutes per cause."""
    g = (enriched.where(F.col("eta_minutes").isNotNull()).groupBy("cause_category")
         .agg(F.count("*").cast("long").alias("n"),
              F.percentile_approx("eta_minutes", [0.5, 0.9], accuracy).alias("q")))
    return g.select("cause_category", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# Each statement restates one query's result independently of the plans above.

_ACTIVE_SQL = "(SELECT DISTINCT * FROM outages WHERE status = 'active')"
_LATEST_FEEDERS_SQL = ("(SELECT * FROM feeders QUALIFY row_number() OVER "
                       "(PARTITION BY feeder_id ORDER BY last_edited DESC) = 1)")
_AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

OUTAGE_FEEDER_JOIN_SQL = f"""
SELECT o.outage_id, o.status, o.cause_category, o.customers_affected, o.started_at, f.voltage_class
FROM (SELECT DISTINCT * FROM outages) o JOIN {_LATEST_FEEDERS_SQL} f ON o.feeder_id = f.feeder_id
"""

CAUSE_SUMMARY_SQL = f"""
SELECT o.cause_category, count(*)::BIGINT AS n,
       coalesce(sum(o.customers_affected), 0)::BIGINT AS customers,
       round_even(avg(o.customers_affected), 0)::BIGINT AS mean_customers,
       count_if(o.customers_affected IS NULL)::BIGINT AS n_missing
FROM {_ACTIVE_SQL} o WHERE o.feeder_id IN (SELECT feeder_id FROM feeders)
GROUP BY o.cause_category
"""

VOLTAGE_EXPOSURE_SQL = f"""
SELECT f.voltage_class, count(*)::BIGINT AS active_outages,
       coalesce(sum(o.customers_affected), 0)::BIGINT AS customers_out
FROM {_ACTIVE_SQL} o JOIN {_LATEST_FEEDERS_SQL} f ON o.feeder_id = f.feeder_id
GROUP BY f.voltage_class
"""

SUBSTATION_ROLLUP_SQL = f"""
SELECT f.substation_id, count(DISTINCT o.feeder_id)::BIGINT AS feeders_out, count(*)::BIGINT AS active_outages,
       coalesce(sum(o.customers_affected), 0)::BIGINT AS customers_out
FROM {_ACTIVE_SQL} o JOIN {_LATEST_FEEDERS_SQL} f ON o.feeder_id = f.feeder_id
GROUP BY f.substation_id
"""

OUTAGE_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS active_outages, coalesce(sum(customers_affected), 0)::BIGINT AS customers_affected,
       max(customers_affected)::INTEGER AS largest_outage
FROM {_ACTIVE_SQL} o
"""

OUTAGES_BY_CAUSE_SQL = f"SELECT cause_category, count(*)::BIGINT AS n FROM {_ACTIVE_SQL} o GROUP BY cause_category"

_ENRICH_SQL = f"""
SELECT outage_id, cause_category, customers_affected, crew_notes,
       CASE WHEN customers_affected >= 250 THEN 'High' WHEN customers_affected >= 50 THEN 'Medium'
            ELSE 'Low' END AS severity,
       floor((epoch_us(est_restoration) - epoch_us({_AS_OF_SQL}) + 30000000) / 60000000.0)::INTEGER AS eta_minutes
FROM {_ACTIVE_SQL} o
"""

OUTAGE_ENRICH_SQL = f"""
SELECT *, CASE WHEN eta_minutes < 0 THEN 1 ELSE 0 END AS overdue FROM ({_ENRICH_SQL}) e
"""

CREW_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY customers_affected DESC NULLS LAST, outage_id)::INTEGER AS rank,
       outage_id, customers_affected, cause_category, crew_notes, eta_minutes, overdue
FROM ({OUTAGE_ENRICH_SQL}) e
"""

CREW_ROW_FORMAT_SQL = f"""
SELECT outage_id, severity, overdue,
       CASE WHEN overdue = 1 THEN '#A32D2D' WHEN severity = 'High' THEN '#D85A30'
            WHEN severity = 'Medium' THEN '#BA7517' ELSE '#5F5E5A' END AS sev_color,
       severity || CASE WHEN overdue = 1 THEN ' (overdue)' ELSE '' END AS sev_label,
       coalesce(outage_id, '') || ' — ' || coalesce(cause_category, '') AS title,
       coalesce(crew_notes, '') || chr(10) || 'Customers affected: ' || coalesce(customers_affected::VARCHAR, '')
         || '   ' || 'ETA: ' || coalesce(eta_minutes::VARCHAR, '') || ' min' AS body
FROM ({OUTAGE_ENRICH_SQL}) e
"""

STORM_HOT_FEEDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY customers_out DESC, active_outages DESC, feeder_id)::INTEGER AS rank, *
FROM (SELECT feeder_id, count(*)::BIGINT AS active_outages,
             coalesce(sum(customers_affected), 0)::BIGINT AS customers_out
      FROM {_ACTIVE_SQL} o WHERE feeder_id IS NOT NULL GROUP BY feeder_id) t
ORDER BY rank LIMIT 10
"""

FEEDER_OUTAGE_COUNTS_SQL = f"""
SELECT f.feeder_id, count(o.outage_id)::BIGINT AS outages, coalesce(count_if(o.status = 'active'), 0)::BIGINT AS active_outages,
       coalesce(sum(o.customers_affected), 0)::BIGINT AS customer_interruptions, f.customers_served,
       CASE WHEN f.customers_served IS NULL OR f.customers_served = 0 THEN NULL
            ELSE coalesce(sum(o.customers_affected), 0) / f.customers_served END AS interruption_ratio
FROM {_LATEST_FEEDERS_SQL} f LEFT JOIN (SELECT DISTINCT * FROM outages) o ON o.feeder_id = f.feeder_id
GROUP BY f.feeder_id, f.customers_served
"""

AFFECTED_SERVICE_POINTS_SQL = f"""
WITH hot AS (SELECT feeder_id, count(*)::BIGINT AS active_outages FROM {_ACTIVE_SQL} o
             WHERE feeder_id IS NOT NULL GROUP BY feeder_id),
sp AS (SELECT d.feeder_id, s.service_point_id, s.account_number
       FROM devices d JOIN service_points s ON s.device_id = d.device_id)
SELECT h.feeder_id, h.active_outages, count(DISTINCT sp.service_point_id)::BIGINT AS service_points,
       count(DISTINCT sp.account_number)::BIGINT AS accounts
FROM hot h LEFT JOIN sp ON sp.feeder_id = h.feeder_id
GROUP BY h.feeder_id, h.active_outages
"""
