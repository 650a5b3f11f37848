"""Dense ids, samples and child rows for building network tables.

`global_row_number` numbers rows 1, 2, 3, ... in a total order without a
window over the whole table (which would move every row into one task):
rows are range-partitioned and sorted on the order, written once with their
partition and position, and shifted by the row counts of the partitions before
them. Counts and rows come from the same written copy, because a second
partitioning would sample other boundaries. The per-partition counts are one
row per partition, so joining them back is a broadcast of a frame whose size
is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.session import run_dir
from feederlake.sources.layers import distinct_service_points, flatten_point, latest_feeders


#: Random draws are counted by so many of their high bits.
SLOT_BITS = 14


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """`df` with a gapless 1-based row number in the total order `order`.

    `order` must be total (end with a key), or ties are numbered arbitrarily.
    """
    spark = df.sparkSession
    path = run_dir(spark, "numbered")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    (ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    # monotonically_increasing_id is (partition index << 33) + position in the partition.
    local = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_pos") + F.col("_off") + F.lit(1))
            .drop("_pid", "_mid", "_pos", "_off"))


def sequence_ids(service_points: DataFrame, prefix: str = "SP", width: int = 9) -> DataFrame:
    """Dense, zero-padded ids for the distinct service_point_id values in code-point order.

    An id longer than `width` digits is written in full, so ids never collide.
    """
    ids = service_points.select("service_point_id").where(F.col("service_point_id").isNotNull()).distinct()
    numbered = global_row_number(ids, [F.col("service_point_id").asc()], "seq_no")
    return numbered.select("service_point_id", F.col("seq_no").cast("long"),
                           F.format_string(f"{prefix}%0{width}d", F.col("seq_no")).alias("new_id"))


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, distinct keys) rows without replacement, repeatable for a seed.

    Each key gets a 64-bit hash of (seed, key) as its random draw; the n lowest
    are kept. A histogram of the draws tells below which value enough rows lie,
    so that only these are fetched; the rest of the table is never shuffled. As
    copies of a row share its draw, the cut moves up until enough keys are below it.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    slot = F.shiftright(draw, 64 - SLOT_BITS)  # from the lowest draws, which are negative, to the highest
    rows = {r["slot"]: r["n"] for r in df.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).collect()}
    cut, below, wanted = -(1 << (SLOT_BITS - 1)), 0, n
    while True:
        while below < wanted and cut < 1 << (SLOT_BITS - 1):
            below += rows.get(cut, 0)
            cut += 1
        drawn = df.where(slot < cut)
        if cut == 1 << (SLOT_BITS - 1) or drawn.select(key).distinct().count() >= n:
            break
        wanted = 2 * max(below, 1)
    return drawn.dropDuplicates([key]).withColumn("_draw", draw).orderBy("_draw", key).limit(n).drop("_draw")


def sample_service_points(service_points: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    return flatten_point(sample_rows(service_points, "service_point_id", n, seed))


def child_fanout(parents: DataFrame, key: str, n: int, child_key: str, suffix: str,
                 pad: int = 0) -> DataFrame:
    """`n` child rows per parent: child id = parent id + suffix + k (k from 1 to n)."""
    k = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k")
    kid = F.format_string(f"%s{suffix}%0{pad}d" if pad else f"%s{suffix}%d", F.col(key), F.col("k"))
    return parents.select(key, k).select(kid.alias(child_key), key, F.col("k").cast("int"))


def feeder_devices(feeders: DataFrame, n: int = 5) -> DataFrame:
    """Stand-in devices: n per feeder, ids `<feeder_id>-D<k>`."""
    f = latest_feeders(feeders.select("feeder_id", "last_edited")).select("feeder_id")
    return child_fanout(f, "feeder_id", n, "device_id", "-D")


# Reference SQL (DuckDB) of the network-building helpers.
CHILD_FANOUT_SQL = """
SELECT feeder_id || '-D' || k AS device_id, feeder_id, k::INTEGER AS k
FROM (SELECT DISTINCT feeder_id FROM feeders) f, (SELECT unnest(range(1, 6)) AS k) n
"""

SEQUENCE_IDS_SQL = """
SELECT service_point_id, row_number() OVER (ORDER BY service_point_id COLLATE "C")::BIGINT AS seq_no,
       'SP' || CASE WHEN length(row_number() OVER (ORDER BY service_point_id COLLATE "C")::VARCHAR) >= 9
                    THEN row_number() OVER (ORDER BY service_point_id COLLATE "C")::VARCHAR
                    ELSE lpad(row_number() OVER (ORDER BY service_point_id COLLATE "C")::VARCHAR, 9, '0') END AS new_id
FROM (SELECT DISTINCT service_point_id FROM service_points WHERE service_point_id IS NOT NULL) s
"""
