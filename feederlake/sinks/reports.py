"""Small report files: the analyst's cause summary as CSV.

The summary has one row per cause, so it is written as a single file. Lines
are formatted in Spark the way R's `write.csv(row.names = FALSE)` writes
them: text quoted with inner quotes doubled, numbers bare, NULL as NA.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_COLUMNS = ["cause_category", "n", "customers", "mean_customers", "n_missing"]


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def _na(c: Column) -> Column:
    return F.coalesce(c, F.lit("NA"))


def cause_summary_lines(summary: DataFrame) -> DataFrame:
    """(line_no, line) of the CSV: header first, rows by customers desc, cause asc, NULL last."""
    order = [F.desc("customers"), F.asc_nulls_last("cause_category")]
    body = summary.select(
        F.row_number().over(Window.orderBy(*order)).alias("k"),
        F.concat_ws(",", _na(_quoted(F.col("cause_category"))), F.col("n").cast("string"),
                    F.col("customers").cast("string"), _na(F.col("mean_customers").cast("string")),
                    F.col("n_missing").cast("string")).alias("line"))
    header = ",".join(f'"{c}"' for c in CSV_COLUMNS)
    head = summary.sparkSession.createDataFrame([(0, header)], "k int, line string")
    return head.unionByName(body.select(F.col("k").cast("int"), "line")) \
        .select((F.col("k") + 1).cast("int").alias("line_no"), "line")


def write_lines(lines: DataFrame, path: str) -> str:
    """Write (line_no, line) as one text file in line order; returns the folder."""
    (lines.coalesce(1).sortWithinPartitions("line_no").select("line")
     .write.mode("errorifexists").text(path))
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A single-file text folder read back as (line_no, line) in file order."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line"))
    return raw.select(F.row_number().over(Window.orderBy("_i")).cast("int").alias("line_no"), "line")


def _cause_summary_csv_sql() -> str:
    from feederlake.operators.analytics import CAUSE_SUMMARY_SQL
    header = ",".join(f'"{c}"' for c in CSV_COLUMNS)
    return f"""
WITH s AS ({CAUSE_SUMMARY_SQL})
SELECT 1 AS line_no, '{header}' AS line
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY customers DESC, cause_category ASC NULLS LAST))::INTEGER,
       coalesce('"' || replace(cause_category, '"', '""') || '"', 'NA') || ',' || n || ',' || customers || ','
       || coalesce(mean_customers::VARCHAR, 'NA') || ',' || n_missing
FROM s
"""


# Reference SQL (DuckDB) of the cause summary file's lines.
CAUSE_SUMMARY_CSV_SQL = _cause_summary_csv_sql()
