"""Reading stored layers with their declared schemas.

A layer is read with `spark.read.schema(declared)`, never by inference. The
schemas of its files are compared with the declared one first (footers only,
no data; those of a layer of several files are read in tasks), so a file whose
columns drifted fails loudly instead of reading as NULLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feederlake import schemas


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def layer_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _strip(dtype: T.DataType):
    """A type with nullability and metadata removed, for comparison."""
    if isinstance(dtype, T.StructType):
        return tuple((f.name, _strip(f.dataType)) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return ("array", _strip(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _strip(dtype.keyType), _strip(dtype.valueType))
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp_ntz"
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    got = {f.name: _strip(f.dataType) for f in found.fields}
    for f in declared.fields:
        if f.name not in got:
            raise SchemaMismatch(f"{path}: column {f.name} is missing")
        if got[f.name] != _strip(f.dataType):
            raise SchemaMismatch(
                f"{path}: column {f.name} is {found[f.name].dataType.simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a file as Spark names it, and the file's path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlsplit(uri).path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def files_without(spark: SparkSession, files: list[str], names: list[str]) -> DataFrame:
    """(path, missing) for each file that lacks one of the named columns."""
    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column("path").to_pylist():
                store, path = open_store(uri)
                with store.open_input_file(path) as file:
                    has = set(pq.read_schema(file).names)
                found += [(uri, name) for name in names if name not in has]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["path", "missing"])

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks)
    return listed.mapInArrow(missing, "path string, missing string")


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless every file at `path` has the declared columns and types.

    Merging the files' schemas finds types that differ, but not a column that only some files have; the names in
    each footer find that.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if len(files) < 2:
        return check_schema(spark.read.parquet(path).schema, declared, path)
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:  # which of them depends on the session
        raise SchemaMismatch(f"{path}: the schemas of its files can't be merged") from error
    check_schema(merged, declared, path)
    lacking = files_without(spark, files, declared.names).first()
    if lacking:
        raise SchemaMismatch(f"{lacking.path}: column {lacking.missing} is missing")


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               columns: list[str] | None = None, check: bool = True) -> DataFrame:
    """Read Parquet at `path` with a declared schema, optionally projected."""
    if check:
        check_files(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_layer(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None, check: bool = True) -> DataFrame:
    """Read one of the project's tables from the folder `root`."""
    return read_table(spark, layer_path(root, name), schemas.LAYERS[name], columns, check)


def layer_scan(spark: SparkSession, root: str, layer: str = "outages",
               columns: list[str] | None = None, with_geometry: bool = True) -> DataFrame:
    """Read a stored layer, with or without its geometry column.

    Values come back as stored: no trimming, no case change, duplicates kept.
    """
    df = read_layer(spark, root, layer, check=True)
    if columns is None:
        columns = [c for c in df.columns if with_geometry or c != "geom"]
    return df.select(*columns)


def outage_columns_scan(spark: SparkSession, root: str) -> DataFrame:
    """The outage columns an analyst frame starts from."""
    return layer_scan(spark, root, "outages",
                      ["outage_id", "status", "cause_category", "customers_affected", "started_at"])


# ---------------------------------------------------------------------------
# Canonical current views of tables that may hold repeated keys.

def distinct_outages(outages: DataFrame) -> DataFrame:
    """Outages with exact duplicate rows counted once.

    Rows that share an outage_id are copies, so deduplicating on the key alone
    is exact and hashes one column instead of ten.
    """
    return outages.dropDuplicates(["outage_id"])


def latest_feeders(feeders: DataFrame) -> DataFrame:
    """Per feeder_id the row with the latest last_edited.

    A grouped `max_by` combines map-side, so a feeder listed many times costs
    one partial row per task rather than a sort of all its rows.
    """
    cols = [c for c in feeders.columns if c != "feeder_id"]
    geom_field = feeders.schema["geom"] if "geom" in feeders.columns else None
    latest = (feeders.groupBy("feeder_id")
              .agg(F.max_by(F.struct(*cols), F.col("last_edited")).alias("r"))
              .select("feeder_id", *[F.col(f"r.{c}").alias(c) for c in cols]))
    if geom_field is not None:
        latest = latest.withColumn("geom", F.col("geom").alias("geom", metadata=geom_field.metadata))
    return latest


def distinct_service_points(service_points: DataFrame) -> DataFrame:
    """Service points with copies removed (equal ids are copies)."""
    return service_points.dropDuplicates(["service_point_id"])


def flatten_point(df: DataFrame, col: str = "geom") -> DataFrame:
    """Replace a point struct column by plain x and y columns, in place."""
    cols = []
    for c in df.columns:
        if c == col:
            cols += [F.col(f"{col}.x").alias("x"), F.col(f"{col}.y").alias("y")]
        else:
            cols.append(F.col(c))
    return df.select(*cols)
