"""Writing web pages as WARC archives, and reading such archives in parallel.

A page whose payload another page already has becomes a revisit record, which names that page's record instead of
repeating the payload.

An archive has no index, and a payload may itself hold what looks like the start of a record. Reading tasks so only
find candidates, each with the offset at which its successor must start by its own length field. Following these
pointers from the start of a file leads through the true records alone. Candidates that follow one another without
a gap form a run, which is passed in one step; where a file has several runs, every round doubles the length of the
jumps. Candidates that are never reached are parts of a payload and go back into it.

Defined results: a missing payload is empty; pages without an id are never revisits; rows with the same id are
written one by one; pages without a URL have no target; an archive that breaks off inside a record is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake.session import run_dir

END = "\r\n\r\n"
MAGIC = "WARC/1."
#: Payloads from this size on are stored once.
LEAST_REVISIT = 100
RECORD_ID = "urn:page:"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one WARC file per task, with a record for every row of `pages` (page_id, url, payload)."""
    spark = pages.sparkSession
    payload = F.coalesce("payload", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                         F.octet_length(payload).alias("size"))
    # Written first, so that its size is known: where few payloads repeat, the pages aren't shuffled.
    repeated = run_dir(spark, "repeated-payloads")
    (sized.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
     .where("n > 1").select("digest", "first_id").write.parquet(repeated))
    page = sized.join(spark.read.parquet(repeated), "digest", "left")
    again = F.coalesce((F.col("size") >= LEAST_REVISIT) & (F.col("page_id") > F.col("first_id")), F.lit(False))

    def field(name: str, *value: Column | str) -> Column:
        """A header line, or nothing if a part of its value is missing."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.concat("http", F.when(again, "").otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", f"<{RECORD_ID}", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", "sha256:", F.col("digest")),
        F.when(again, F.concat(field("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                               field("WARC-Refers-To", f"<{RECORD_ID}", F.col("first_id").cast("string"), ">"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit(END), "block")
    (page.withColumn("http", http).withColumn("block", block).select(record)
     .write.option("lineSep", END).text(folder))


def header(head: Column, name: str) -> Column:
    """A field of a record's header; NULL without it."""
    return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def head_of(data: Column) -> Column:
    return F.substring_index(data, END, 1)


def find_candidates(found: DataFrame) -> DataFrame:
    """row, file, split, start and next of every candidate, and the end of its file; offsets count from the file's start."""
    spark = found.sparkSession
    # The separator that ended the row before took the record's magic with it.
    own = F.when(F.col("split") + F.col("row_in_split") == 0, 0).otherwise(len(MAGIC))
    in_split = Window.partitionBy("file", "split").orderBy("row")
    sized = found.select("row", "file", "split", "file_size", F.octet_length("data").cast("long").alias("size"),
                         F.octet_length(head_of(F.col("data"))).alias("head_size"),
                         header(head_of(F.col("data")), "Content-Length").try_cast("long").alias("length"))
    folder = run_dir(spark, "candidates")
    sized.write.parquet(folder)
    sized = spark.read.parquet(folder)
    step = F.col("size") + len(END) + len(MAGIC)
    splits = sized.groupBy("file", "split").agg(F.sum(step).alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    data_at = F.col("before") + F.sum(step).over(in_split) - step
    placed = (sized.join(splits.select("file", "split", before.alias("before")), ["file", "split"])
              .withColumn("row_in_split", F.row_number().over(in_split) - 1).withColumn("data_at", data_at))
    return placed.select(
        "row", "file", "split", (F.col("data_at") - own).alias("start"),
        (F.col("data_at") + F.col("head_size") + len(END) + F.col("length") + len(END)).alias("next"),
        F.least(F.col("data_at") + F.col("size") + len(END), "file_size").alias("upto"), "file_size")


def follow_pointers(candidates: DataFrame) -> DataFrame:
    """The candidates with `is_record`, whether the chain of records from the start of their file reaches them."""
    spark, folder = candidates.sparkSession, run_dir(candidates.sparkSession, "chains")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    in_split = Window.partitionBy("file", "split").orderBy("start")
    breaks = (~F.col("next").eqNullSafe(F.lead("start").over(in_split))).cast("int")
    run = F.coalesce(F.sum("breaks").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    links = stored(candidates.withColumn("breaks", breaks).withColumn("run", F.struct("file", "split", run.alias("k"))).drop("breaks"), "links")
    ends = links.groupBy("run").agg(F.max_by("next", "start").alias("start"), F.first("file").alias("file"))
    jumps = stored(ends.join(links.select("file", "start", F.col("run").alias("to")), ["file", "start"])
                   .select("run", "to", F.col("start").alias("entry")), "jumps-0")
    reached = stored(links.where("start = 0").select("run", F.col("start").alias("entry")), "reached-0")
    k = 0
    while not jumps.isEmpty():
        k += 1
        further = reached.select("run").join(jumps, "run").select(F.col("to").alias("run"), "entry")
        reached = stored(reached.unionByName(further).distinct(), f"reached-{k}")
        then = jumps.select(F.col("run").alias("to"), F.col("to").alias("after"), F.col("entry").alias("later"))
        jumps = stored(jumps.join(then, "to").select("run", F.col("after").alias("to"), F.col("later").alias("entry")), f"jumps-{k}")
    return links.join(reached, "run", "left").withColumn("is_record", F.coalesce(F.col("start") >= F.col("entry"), F.lit(False)))


def record_fields(data: DataFrame) -> DataFrame:
    """The fields of whole records, given as text from their magic on."""
    head = data.select(head_of(F.col("data")).alias("head"), F.col("data").cast("binary").alias("data"))
    block = F.substring("data", F.octet_length("head") + len(END) + 1, header(F.col("head"), "Content-Length").cast("int"))
    parts = head.select("head", block.alias("block"), F.lower(header(F.col("head"), "Content-Type")).startswith("application/http").alias("is_http"))
    http = F.when(F.col("is_http"), head_of(F.col("block").cast("string")))
    payload = F.when(F.col("http").isNull(), F.col("block")).otherwise(
        F.substring("block", F.octet_length("http") + len(END) + 1, F.octet_length("block")))
    own = header(F.col("head"), "WARC-Type") != "revisit"
    name = lambda field: F.regexp_extract(header(F.col("head"), field), "^<?(.*?)>?$", 1)
    return parts.withColumn("http", http).withColumn("payload", F.when(own, payload)).select(
        header(F.col("head"), "WARC-Type").alias("record_type"), name("WARC-Record-ID").alias("record_id"),
        name("WARC-Refers-To").alias("refers_to"), name("WARC-Target-URI").alias("url"),
        F.when(own, F.octet_length("payload")).otherwise(header(F.col("http"), "Content-Length").try_cast("long")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.substring_index(header(F.col("head"), "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        "payload")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all WARC files of a folder.

    Columns: record_type, record_id, refers_to, url, payload_bytes and payload_digest (SHA-256), which for revisits are
    those of the payload they refer to, and payload (NULL for revisits).
    """
    # Both passes must cut the files alike, so here the cuts don't depend on how many executors there are.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    lines = session.read.option("lineSep", END + MAGIC).text(folder).select(
        F.monotonically_increasing_id().alias("row"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_size").alias("file_size"), F.col("value").alias("data"))
    links = follow_pointers(find_candidates(lines))
    broken = links.where("is_record").groupBy("file").agg(F.max("next").alias("next"), F.first("file_size").alias("size")).where(
        "next is null or next <> size")
    if not broken.isEmpty():
        raise ValueError(f"{broken.first()['file']} breaks off inside a record")
    parts_of = F.last(F.when(F.col("is_record"), F.col("row")), True).over(Window.partitionBy("file").orderBy("start"))
    folder = run_dir(spark, "split-records")
    # Records that other candidates lie in, and these candidates.
    links.where("not is_record or next <> upto").select("row", "start", parts_of.alias("record")).write.parquet(folder)
    parts = spark.read.parquet(folder)
    whole = lines.join(parts.select("row"), "row", "left_anti").select("data")
    if not parts.isEmpty():
        pieces = lines.select("row", "data").join(parts, "row").groupBy("record").agg(
            F.sort_array(F.collect_list(F.struct("start", "data"))).alias("pieces"))
        whole = whole.unionByName(pieces.select(F.array_join(F.col("pieces.data"), END + MAGIC).alias("data")))
    return record_fields(whole)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages of the folder, written to archives and read back."""
    archives = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", F.col("html").alias("payload")), archives)
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
