"""A paged feature service as a Spark data source (Python Data Source API).

`spark.read.format("feature_service")` lands every page of one poll as
(poll_id, page_offset, fetched_at, body). The driver asks the service for
its feature count once; the offsets are then split into ranges, one input
partition per range, and each range is fetched on an executor. Pages are
requested in object-id order and a range is filled completely: when the
service returns fewer features than asked (a server-side cap), the next
request starts after the last feature received instead of skipping to the
next multiple of the page size. The last range goes on until a page is
empty, so features added during the poll are landed; the empty page is
landed too, so the landed pages look exactly like a serial poll's.

Options: `url` (layer endpoint), `format` ('json' for Esri JSON, 'geojson'),
`poll_id`, `page_size` (default 1000), `pages_per_partition` (default 8),
`where` (default '1=1'), `order_by` (default 'OBJECTID'), `timeout` (60 s).
Subclasses can replace `fetch` for another transport.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Executors receive this module with the source, so the package need not be
# installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "poll_id bigint, page_offset bigint, fetched_at timestamp, body string"


class OffsetRange(InputPartition):
    def __init__(self, start: int, stop: int, last: bool):
        super().__init__((start, stop, last))
        self.start, self.stop, self.last = start, stop, last


class FeatureServiceSource(DataSource):
    """Pages of one poll of a feature service layer."""

    @classmethod
    def name(cls) -> str:
        return "feature_service"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeatureServiceReader(self, dict(self.options))

    def fetch(self, options: dict, params: dict) -> str:
        """One GET of `{url}/query` with `params`; returns the body text."""
        url = options["url"].rstrip("/") + "/query?" + urllib.parse.urlencode(params)
        with urllib.request.urlopen(url, timeout=float(options.get("timeout", 60))) as r:
            return r.read().decode("utf-8")


class FeatureServiceReader(DataSourceReader):
    def __init__(self, source: FeatureServiceSource, options: dict):
        self.source, self.options = source, options
        self.page_size = int(options.get("page_size", 1000))
        self.per_partition = int(options.get("pages_per_partition", 8))

    def _params(self, **extra) -> dict:
        o = self.options
        params = {"where": o.get("where", "1=1"), "outFields": "*", "f": o.get("format", "geojson"),
                  "orderByFields": o.get("order_by", "OBJECTID")}
        if params["f"] == "json":
            params["outSR"] = 4326
        params.update(extra)
        return params

    def partitions(self):
        body = json.loads(self.source.fetch(self.options, self._params(returnCountOnly="true", f="json")))
        if "error" in body:
            raise RuntimeError(f"service error: {body['error']}")
        total = int(body.get("count", 0))
        pages = max(1, math.ceil(total / self.page_size))
        step = self.per_partition * self.page_size
        starts = list(range(0, pages * self.page_size, step))
        return [OffsetRange(s, min(s + step, total), i == len(starts) - 1) for i, s in enumerate(starts)]

    def read(self, partition: OffsetRange):
        poll_id = int(self.options.get("poll_id", 0))
        offset = partition.start
        while partition.last or offset < partition.stop:
            want = self.page_size if partition.last else min(self.page_size, partition.stop - offset)
            body = self.source.fetch(self.options, self._params(resultOffset=offset, resultRecordCount=want))
            yield (poll_id, offset, dt.datetime.now(dt.timezone.utc), body)
            try:
                got = len(json.loads(body).get("features", []))
            except (ValueError, AttributeError):
                return
            if got == 0:
                return
            offset += got


def register(spark, source_class=FeatureServiceSource) -> None:
    """Make `spark.read.format(source_class.name())` available in this session."""
    spark.dataSource.register(source_class)
