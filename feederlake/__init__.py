"""feederlake: electric distribution network and outage analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, declared with the
DataFrame API so that Catalyst can prune columns, push filters into the Parquet
scan and pick join strategies. Jobs that read or write storage (sources, sinks,
sync runs, publications and streams) take their paths as arguments.
"""

from feederlake.schemas import AS_OF

__all__ = ["AS_OF"]
