"""Reliability figures from the meter record, and how outages change from poll to poll.

An interruption is a group of customers that lost and regained power together. Copies of one interruption
count once. Every operator reduces its rows per outage before it joins or orders them, so an outage or a
substation with a large share of all rows is a few rows by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake.operators.normalize import OUTAGE_FEED_NORMALIZE_SQL
from feederlake.schemas import AS_OF

MONTH = (dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), AS_OF)
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000


def _instant(t: dt.datetime) -> Column:
    return F.unix_micros(F.lit(t).cast("timestamp"))


def _usable() -> Column:
    """Whether an interruption has a customer count and doesn't end before it begins."""
    return F.col("customers").isNotNull() & F.coalesce(F.col("restored_at") >= F.col("interrupted_at"), F.lit(True))


def feeder_reliability_indices(interruptions: DataFrame, outages: DataFrame, feeders: DataFrame,
                               period: tuple[dt.datetime, dt.datetime] = MONTH) -> DataFrame:
    """Per substation: interruptions (SAIFI) and minutes without power (SAIDI, CAIDI) of the average customer.

    `feeders` holds each feeder once. Interruptions whose outage or feeder is unknown form a row without a substation.
    """
    begin, end = (F.lit(t).cast("timestamp") for t in period)
    # Whole microseconds add up exactly, in whatever order tasks deliver them.
    length = (F.least(F.coalesce(F.unix_micros("restored_at"), _instant(period[1])), _instant(period[1]))
              - F.unix_micros("interrupted_at")).cast("decimal(18,0)")
    counted = interruptions.where((F.col("interrupted_at") >= begin) & (F.col("interrupted_at") < end)).distinct()
    figures = ["n_unusable", "customer_interruptions", "customer_minutes"]

    def total(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(*[F.sum(c).cast("decimal(38,0)" if c == "customer_minutes" else "long").alias(c) for c in figures])

    by_outage = total(counted.select(
        "outage_id", (~_usable()).cast("long").alias("n_unusable"),
        F.when(_usable(), F.col("customers").cast("long")).otherwise(0).alias("customer_interruptions"),
        F.when(_usable(), F.col("customers").cast("decimal(10,0)") * length).otherwise(0).alias("customer_minutes")), "outage_id")
    by_feeder = total(by_outage.join(outages.select("outage_id", "feeder_id").distinct(), "outage_id", "left"), "feeder_id")
    found = by_feeder.join(feeders.select("feeder_id", "substation_id"), "feeder_id", "left").select(
        "substation_id", F.lit(0).cast("long").alias("customers_served"), *figures)
    served = feeders.select("substation_id", F.coalesce("customers_served", F.lit(0)).cast("long").alias("customers_served"),
                            *[F.lit(0).alias(c) for c in figures])
    sums = found.unionByName(served).groupBy("substation_id").agg(
        *[F.sum(c).alias(c) for c in ("customers_served", *figures)]).withColumn(
        "customer_minutes", F.col("customer_minutes").cast("double") / F.lit(_MINUTE_US))

    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    return sums.select("*", ratio("customer_interruptions", "customers_served").alias("saifi"),
                       ratio("customer_minutes", "customers_served").alias("saidi"),
                       ratio("customer_minutes", "customer_interruptions").alias("caidi"))


def restoration_curve(interruptions: DataFrame, period: tuple[dt.datetime, dt.datetime] = MONTH) -> DataFrame:
    """For each full hour of the period, both ends included: outages and customers out, customers lost and restored.

    Customers out are a running sum of what each hour lost and restored. An outage's interruptions may overlap,
    so they are first reduced to one row per outage and first hour, and then joined into stretches.
    """
    last = int((period[1] - period[0]).total_seconds() // 3600)

    def hour(c: str) -> Column:
        """The first full hour of the period at or after an instant; all earlier ones are -1."""
        return F.greatest(F.ceil((F.unix_micros(c) - _instant(period[0])) / F.lit(_HOUR_US)), F.lit(-1)).cast("int")

    rows = interruptions.distinct().where(_usable()).select(
        "outage_id", F.col("customers").cast("long").alias("customers"), hour("interrupted_at").alias("lost"),
        hour("restored_at").alias("restored"), F.col("restored_at").isNull().alias("still_out"))
    nothing = F.lit(0).cast("long")
    changes = rows.select(F.col("lost").alias("k"), F.col("customers").alias("customers_lost"),
                          nothing.alias("customers_restored"), nothing.alias("outages")).unionByName(
        rows.where(~F.col("still_out")).select(F.col("restored").alias("k"), nothing.alias("customers_lost"),
                                               F.col("customers").alias("customers_restored"), nothing.alias("outages")))

    first = F.greatest("lost", F.lit(0))
    until = F.when(F.col("still_out"), last).otherwise(F.col("restored") - 1)
    reach = (rows.where(F.col("outage_id").isNotNull() & (first <= until)).groupBy("outage_id", first.alias("first"))
             .agg(F.max(until).alias("until")))
    in_order = Window.partitionBy("outage_id").orderBy("first")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Each hour that a stretch covers for the first time: +1 where it begins, -1 after it ends.
    fresh = reach.select(F.greatest("first", F.coalesce(before + 1, F.lit(0))).alias("first"), "until").where("first <= until")
    edges = fresh.select(F.explode(F.array(F.struct(F.col("first").alias("k"), F.lit(1).cast("long").alias("outages")),
                                           F.struct((F.col("until") + 1).alias("k"), F.lit(-1).cast("long").alias("outages"))))
                         .alias("e")).select("e.k", nothing.alias("customers_lost"), nothing.alias("customers_restored"),
                                             "e.outages")
    sums = [F.sum(c).alias(c) for c in ("customers_lost", "customers_restored", "outages")]
    hours = interruptions.sparkSession.range(-1, last + 1).select(
        F.col("id").cast("int").alias("k"), nothing.alias("customers_lost"), nothing.alias("customers_restored"),
        nothing.alias("outages"))
    hourly = changes.unionByName(edges).where(F.col("k") <= last).groupBy("k").agg(*sums).unionByName(hours).groupBy("k").agg(*sums)
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)  # one row per hour of the period
    return hourly.select(
        "k", F.timestamp_micros(_instant(period[0]) + F.col("k") * F.lit(_HOUR_US)).alias("hour"),
        F.sum("outages").over(upto).alias("outages_out"),
        F.sum(F.col("customers_lost") - F.col("customers_restored")).over(upto).alias("customers_out"),
        "customers_lost", "customers_restored").where("k >= 0").drop("k")


HISTORY_VALUES = ["status", "cause_category", "est_restoration", "customers_affected"]


def outage_history(accepted: DataFrame) -> DataFrame:
    """Versions of every outage: a poll opens one where a value differs from the last poll that carried the outage.

    `accepted` are normalized feed rows with `run_at`. Within a poll an outage's last row counts.
    """
    last = accepted.groupBy("outage_id", "poll_id").agg(
        F.max_by(F.struct("run_at", *HISTORY_VALUES), "seq").alias("v")).select("outage_id", "poll_id", "v.*")
    polls = Window.partitionBy("outage_id").orderBy("poll_id")
    compared = F.struct("status", "cause_category", F.date_trunc("second", "est_restoration").alias("est"), "customers_affected")
    numbered = last.select("*", F.row_number().over(polls).alias("place"), F.lag(compared).over(polls).alias("old"),
                           F.count(F.lit(1)).over(Window.partitionBy("outage_id")).alias("polls"))
    opened = numbered.where(F.col("old").isNull() | ~F.col("old").eqNullSafe(compared))
    return opened.select(
        "outage_id", F.col("poll_id").alias("from_poll_id"), F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(polls).alias("valid_to"), *HISTORY_VALUES,
        (F.coalesce(F.lead("place").over(polls), F.col("polls") + 1) - F.col("place")).cast("long").alias("n_polls"))


def vanished_outages(stored: DataFrame, listed: DataFrame, complete_polls: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Stored active outages that neither the newest complete poll nor a later one lists.

    `listed` has outage_id, poll_id and run_at of every feature of the valid polls; `complete_polls` the poll_id
    of valid polls without skipped rows. Without a complete poll nothing is reported.
    """
    seen = listed.where("outage_id is not null").groupBy("outage_id").agg(
        F.max("poll_id").alias("last_poll_id"), F.max_by("run_at", "poll_id").alias("last_seen_at"))
    newest = complete_polls.agg(F.max("poll_id").alias("newest")).where("newest is not null")
    unseen = F.floor((_instant(as_of) - F.unix_micros("last_seen_at")) / F.lit(_HOUR_US)).cast("long")
    return (stored.where("status = 'active'").select("outage_id").join(seen, "outage_id", "left")
            .join(F.broadcast(newest), F.coalesce("last_poll_id", F.lit(-1)) < F.col("newest"))  # a single row
            .select("outage_id", "last_poll_id", "last_seen_at", unseen.alias("hours_unseen")))


def restoration_estimate_accuracy(feed: DataFrame, interruptions: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How wrong the published restoration times were, by whole hours left until the power was back.

    `feed` has the accepted outage rows of all valid polls with their run_at. Power is back when an outage's last
    interruption ends; outages of which one interruption still lasts are left out. Errors are in minutes, and
    positive where the power came back later than announced.
    """
    ends = F.unix_micros("restored_at")
    back = (interruptions.where("outage_id is not null and (restored_at is null or restored_at >= interrupted_at)").groupBy("outage_id")
            .agg(F.max(ends).alias("back"), F.bool_and(F.coalesce(ends <= _instant(as_of), F.lit(False))).alias("over"))
            .where("over").select("outage_id", "back"))
    told = (feed.groupBy("poll_id", "outage_id").agg(F.max_by(F.struct("status", "est_restoration", "run_at"), "seq").alias("r"))
            .where("r.status = 'active'").select("outage_id", F.unix_micros("r.run_at").alias("now"), F.unix_micros("r.est_restoration").alias("est")))
    error = F.col("back") - F.col("est")
    return (told.join(back, "outage_id").where("now < back")
            .groupBy(F.floor((F.col("back") - F.col("now")) / F.lit(_HOUR_US)).cast("long").alias("hours_left"))
            .agg(F.count("est").alias("n_estimates"), F.count_if(F.col("est").isNull()).alias("n_missing"), F.count_if(error > 0).alias("n_late"),
                 F.sum(error).alias("sum"), F.sum(F.abs(error)).alias("abs"))
            .select("hours_left", "n_estimates", "n_missing", "n_late",
                    *[(F.col(c) / F.nullif("n_estimates", F.lit(0)) / F.lit(_MINUTE_US)).alias(name) for c, name in (("sum", "mean_error"), ("abs", "mean_abs_error"))]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PERIOD_SQL = "TIMESTAMPTZ '2026-11-01 00:00:00+00'", "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

FEEDER_RELIABILITY_INDICES_SQL = f"""
WITH f AS (SELECT * FROM feeders QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY last_edited DESC) = 1),
i AS (SELECT f.substation_id, customers, NOT (customers IS NULL OR coalesce(restored_at < interrupted_at, false)) AS usable,
             (epoch_us(least(coalesce(i.restored_at, {_PERIOD_SQL[1]}), {_PERIOD_SQL[1]})) - epoch_us(interrupted_at))
               AS length
      FROM (SELECT DISTINCT * FROM interruptions WHERE interrupted_at >= {_PERIOD_SQL[0]} AND interrupted_at < {_PERIOD_SQL[1]}) i
      LEFT JOIN (SELECT DISTINCT outage_id, feeder_id FROM outages) o USING (outage_id)
      LEFT JOIN f ON f.feeder_id = o.feeder_id),
a AS (SELECT substation_id, count_if(NOT usable) AS n, coalesce(sum(customers) FILTER (usable), 0) AS ci,
             coalesce(sum(customers::HUGEINT * length) FILTER (usable), 0)::DOUBLE / 60000000 AS cm FROM i GROUP BY substation_id),
s AS (SELECT substation_id, coalesce(sum(customers_served), 0) AS served FROM f GROUP BY substation_id),
k AS (SELECT substation_id FROM a UNION SELECT substation_id FROM s)
SELECT k.substation_id, coalesce(served, 0)::BIGINT AS customers_served, coalesce(n, 0)::BIGINT AS n_unusable,
       coalesce(ci, 0)::BIGINT AS customer_interruptions, coalesce(cm, 0)::DOUBLE AS customer_minutes,
       coalesce(ci, 0) / nullif(served, 0)::DOUBLE AS saifi, coalesce(cm, 0) / nullif(served, 0)::DOUBLE AS saidi,
       cm / nullif(ci, 0)::DOUBLE AS caidi
FROM k LEFT JOIN a ON a.substation_id IS NOT DISTINCT FROM k.substation_id
LEFT JOIN s ON s.substation_id IS NOT DISTINCT FROM k.substation_id
"""

RESTORATION_CURVE_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM interruptions
           WHERE customers IS NOT NULL AND (restored_at IS NULL OR restored_at >= interrupted_at)),
h AS (SELECT unnest(generate_series({_PERIOD_SQL[0]}, {_PERIOD_SQL[1]}, INTERVAL 1 HOUR)) AS hour)
SELECT hour, count(DISTINCT outage_id) FILTER (restored_at IS NULL OR restored_at > hour)::BIGINT AS outages_out,
       coalesce(sum(customers) FILTER (restored_at IS NULL OR restored_at > hour), 0)::BIGINT AS customers_out,
       coalesce(sum(customers) FILTER (interrupted_at > hour - INTERVAL 1 HOUR), 0)::BIGINT AS customers_lost,
       coalesce(sum(customers) FILTER (restored_at > hour - INTERVAL 1 HOUR AND restored_at <= hour), 0)::BIGINT
         AS customers_restored
FROM h LEFT JOIN i ON interrupted_at <= hour GROUP BY hour
"""

# Built on the normalized outage feed of `normalize`.
RESTORATION_ESTIMATE_ACCURACY_SQL = f"""
WITH b AS (SELECT outage_id, max(epoch_us(restored_at)) AS back FROM (SELECT DISTINCT * FROM interruptions) i
           WHERE restored_at IS NULL OR restored_at >= interrupted_at GROUP BY outage_id
           HAVING bool_and(restored_at IS NOT NULL AND restored_at <= {_PERIOD_SQL[1]})),
n AS (SELECT * FROM ({OUTAGE_FEED_NORMALIZE_SQL}) f QUALIFY row_number() OVER (PARTITION BY poll_id, outage_id ORDER BY seq DESC) = 1),
p AS (SELECT poll_id, min(epoch_us(fetched_at)) AS now FROM outage_pages GROUP BY poll_id)
SELECT floor((back - now) / 3600000000)::BIGINT AS hours_left, count(est_restoration) AS n_estimates, coalesce(count_if(est_restoration IS NULL), 0)::BIGINT AS n_missing,
       coalesce(count_if(epoch_us(est_restoration) < back), 0)::BIGINT AS n_late, avg(back - epoch_us(est_restoration)) / 60000000 AS mean_error,
       avg(abs(back - epoch_us(est_restoration))) / 60000000 AS mean_abs_error
FROM n JOIN p USING (poll_id) JOIN b USING (outage_id) WHERE status = 'active' AND now < back GROUP BY hours_left
"""
