"""The privacy boundary: public layers built by allow-list projection.

The public layers are the only outputs meant for the open map. Each is an
explicit allow-list `select`, so a column added to the stored table never
leaks by default. Exact counts become bands, points snap to a grid and lines
are generalised. Generalisation keeps endpoints, so a public feeder still
reveals where it starts; it is not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.geometry import as_point, snap_point
from feederlake.functions.labels import feeder_band, outage_band
from feederlake.operators.simplify import simplify_line
from feederlake.schemas import PUBLIC_GRID, PUBLIC_TOLERANCE, geom_meta
from feederlake.sources.layers import distinct_outages, flatten_point, latest_feeders


def outages_public(outages: DataFrame, grid: float = PUBLIC_GRID, dedupe: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Active outages only, seven columns, banded counts and grid-snapped points; `also` names columns to carry along."""
    active = outages.where(F.col("status") == "active")
    src = distinct_outages(active) if dedupe else active
    return (src
            .select(*also, "outage_id", "status", "cause_category", "started_at", "est_restoration",
                    outage_band(F.col("customers_affected")).alias("customers_band"),
                    as_point(snap_point(F.col("geom"), grid))))


def feeders_public(feeders: DataFrame, tolerance: float = PUBLIC_TOLERANCE, latest: bool = True,
                   also: tuple[str, ...] = ()) -> DataFrame:
    """Every feeder, five columns, banded counts and simplified lines; `also` names columns to carry along."""
    src = latest_feeders(feeders) if latest else feeders
    return src.select(
        *also, "feeder_id", "voltage_class",
        feeder_band(F.col("customers_served")).alias("customers_band"),
        "last_edited",
        simplify_line(F.col("geom"), tolerance).alias("geom", metadata=geom_meta("LineString")))


def redacted_feed(outages: DataFrame, hide: tuple[str, ...] = ("crew_notes",)) -> DataFrame:
    """The view a downstream sync reads: hidden fields, never hidden rows.

    No status filter: a downstream copy must see an outage turn 'restored'.
    """
    return flatten_point(outages.drop(*hide))


def outages_public_flat(outages: DataFrame) -> DataFrame:
    return flatten_point(outages_public(outages))


# Reference SQL (DuckDB) of the public outage layer with the point flattened.
OUTAGES_PUBLIC_SQL = """
SELECT outage_id, status, cause_category, started_at, est_restoration,
       CASE WHEN customers_affected < 50 THEN 'under_50' WHEN customers_affected < 250 THEN '50_250'
            ELSE 'over_250' END AS customers_band,
       round_even(geom.x / 2e-3, 0) * 2e-3 + 0.0 AS x, round_even(geom.y / 2e-3, 0) * 2e-3 + 0.0 AS y
FROM (SELECT DISTINCT * FROM outages) o WHERE status = 'active'
"""

# Reference SQL (DuckDB) of the view a downstream sync reads.
REDACTED_FEED_SQL = """
SELECT outage_id, feeder_id, status, cause_category, started_at, est_restoration, restored_at,
       customers_affected, geom.x AS x, geom.y AS y
FROM outages
"""
