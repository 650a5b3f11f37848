"""Band, severity and display lookups shared by the public and internal views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def outage_band(customers: Column) -> Column:
    """Public outage size band. A band edge belongs to the upper band; NULL is 'over_250'."""
    return (F.when(customers < 50, "under_50")
            .when(customers < 250, "50_250")
            .otherwise("over_250"))


def feeder_band(customers: Column) -> Column:
    """Public feeder size band. A band edge belongs to the upper band; NULL is 'over_1500'."""
    return (F.when(customers < 500, "under_500")
            .when(customers < 1500, "500_1500")
            .otherwise("over_1500"))


def severity(customers: Column) -> Column:
    """Internal severity: NULL counts are 'Low'."""
    return (F.when(customers >= 250, "High")
            .when(customers >= 50, "Medium")
            .otherwise("Low"))


# Severity colours of the crew list, by first match: overdue, High, Medium, anything else.
SEV_COLOR_OVERDUE = "#A32D2D"
SEV_COLOR_HIGH = "#D85A30"
SEV_COLOR_MEDIUM = "#BA7517"
SEV_COLOR_OTHER = "#5F5E5A"

# Public map line colours by exact voltage class, and the colour of any other class.
FEEDER_LINE_COLORS = {"138kV/25kV": "#2166ac", "69kV/12.5kV": "#67a9cf"}
FEEDER_LINE_OTHER = "#999999"

# Public map circle radius and colour by outage band, and those of any other value.
OUTAGE_RADIUS = {"over_250": 11, "50_250": 8, "under_50": 5}
OUTAGE_RADIUS_OTHER = 5
OUTAGE_COLORS = {"over_250": "#d7301f", "50_250": "#fc8d59", "under_50": "#fdcc8a"}
OUTAGE_COLOR_OTHER = "#ccc"


def lookup(col: Column, table: dict, default) -> Column:
    """Exact-match lookup through a literal map, with a default for misses and NULL."""
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), F.lit(default))


# Reference SQL (DuckDB) of the public map's display fields.
OUTAGE_MAP_FEATURES_SQL = """
WITH p AS (SELECT outage_id, est_restoration,
                  CASE WHEN customers_affected < 50 THEN 'under_50' WHEN customers_affected < 250 THEN '50_250'
                       ELSE 'over_250' END AS band
           FROM (SELECT DISTINCT * FROM outages) o WHERE status = 'active')
SELECT outage_id,
       CASE band WHEN 'over_250' THEN 11 WHEN '50_250' THEN 8 WHEN 'under_50' THEN 5 ELSE 5 END AS radius,
       CASE band WHEN 'over_250' THEN '#d7301f' WHEN '50_250' THEN '#fc8d59' WHEN 'under_50' THEN '#fdcc8a'
            ELSE '#ccc' END AS color,
       coalesce(strftime(est_restoration AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'assessing') AS restoration
FROM p
"""

FEEDER_MAP_FEATURES_SQL = """
SELECT feeder_id, CASE voltage_class WHEN '138kV/25kV' THEN '#2166ac' WHEN '69kV/12.5kV' THEN '#67a9cf'
                  ELSE '#999999' END AS line_color
FROM (SELECT DISTINCT feeder_id, voltage_class, last_edited FROM feeders
      QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY last_edited DESC) = 1) f
"""
