"""Web archives: writing WARC records, and reading them back in parallel.

Archives are uncompressed, so that tasks can read any part of a file.  A task
cannot tell a record's first line from the same bytes within a payload.  It
therefore takes every such line for a candidate and notes where its record
would end.  These links make chains; what can be reached from the start of the
file is a record, and everything else was payload.  Reachability is found by
pointer jumping, which doubles the length of the links each round.
"""

from __future__ import annotations

import base64

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.session import scratch_dir

# A record's first line is this and 0 or 1, the versions in use.
MARK = "WARC/1."
LINE_END = "\r\n"
RECORD_END = "\r\n\r\n"


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32; one that is in base32 stays."""
    def encode(digests: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(d)).decode() if d and len(d) == 40 else d
                         for d in digests.to_pylist()], pa.string())
    return F.arrow_udf(encode, "string")(digest)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, captured: Column | None = None) -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``).
    ``captured`` is the time at which a page was fetched, by default now.

    Among equal payloads of at least ``least_bytes`` bytes, the one with the
    largest ``page_id`` is a response and the others are revisits of it, which
    hold only the HTTP header; rows that repeat that id are responses too.  A
    null html is an empty payload.  Rows without an id are responses, unless a
    page with an id has their payload."""
    spark = pages.sparkSession
    captured = F.current_timestamp() if captured is None else F.coalesce(captured, F.current_timestamp())
    date = F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", date.alias("date"), F.coalesce(F.regexp_replace("url", r"[\r\n]", " "), F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    shared = (rows.filter(F.octet_length("html") >= least_bytes).groupBy("sha1")
              .agg(F.count("*").alias("n"), F.max("page_id").alias("refers_to")).filter("n > 1").drop("n"))
    # written first, so that Spark knows its size and moves the pages only when it is large
    repeated = scratch_dir(spark, "payloads")
    shared.write.parquet(repeated)
    rows = rows.join(spark.read.parquet(repeated), "sha1", "left")
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"{MARK}1{LINE_END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), "date", F.lit("\r\nWARC-Target-URI: "), "url",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("sha1")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in a folder, of versions 1.0 and 1.1 and of
    any type: ``record_id``, ``record_type``, ``date``, ``url``, and of records
    that this library wrote ``page_id`` and ``refers_to``; ``payload_bytes`` and
    ``payload_digest``.  Headers that a record lacks are null.

    The payload is what follows the HTTP header, or the whole block of a record
    without one.  Its size and digest are taken from the bytes as read, those of
    a revisit from its headers.  Files that end in .gz are read too, each by one
    task.  Per file, one task orders the places of its records (not their
    texts), so files are best kept to a few gigabytes."""
    # a row is what lies between two candidates' first lines; the first row of a file precedes the first candidate
    parts = spark.read.option("lineSep", MARK).text(path).withColumn("part_id", F.md5("value"))
    head = F.substring_index("value", RECORD_END, 1)
    version = F.startswith("value", F.lit("0" + LINE_END)) | F.startswith("value", F.lit("1" + LINE_END))
    length = F.when(version, F.regexp_extract(head, r"\r\n(?i:Content-Length):[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", 1))
    own = F.octet_length("value").cast("long")
    ends = F.octet_length(head) + len(RECORD_END) + F.expr("try_cast(nullif(length, '') as long)") + len(RECORD_END)
    candidates = (parts.withColumn("length", length).withColumn("ends", ends)
                  .withColumn("whole", F.coalesce(F.col("ends") == own, F.lit(False)))
                  .select(F.col("_metadata.file_path").alias("file"),
                          F.struct(F.col("_metadata.file_block_start").alias("block"),
                                   F.monotonically_increasing_id().alias("n")).alias("place"), "part_id",
                          (own + len(MARK)).alias("bytes"), (F.col("ends") + len(MARK)).alias("ends"), "whole",
                          F.when(F.col("whole"), _record(F.col("value"))).alias("record")).checkpoint())
    in_file = Window.partitionBy("file").orderBy("place")
    start = F.sum("bytes").over(in_file) - F.col("bytes") - len(MARK)
    links = (candidates.withColumn("start", start).filter("start >= 0")
             .withColumn("next", F.col("start") + F.col("ends")))

    # Records that end where the next candidate begins form runs.  A run is entered at its first record: where the
    # one before is no such record, or where a longer record ends.
    landed = links.filter("not whole").select("file", F.col("next").alias("start"), F.lit(True).alias("landed")).distinct()
    in_file = Window.partitionBy("file").orderBy("start")
    enters = F.col("landed").isNotNull() | ~F.coalesce(F.lag("whole").over(in_file), F.lit(False))
    links = (links.join(landed, ["file", "start"], "left").withColumn("enters", enters)
             .withColumn("run", F.max(F.when(F.col("enters"), F.col("start"))).over(in_file)))
    runs = links.groupBy("file", F.col("run").alias("start")).agg(F.max_by("next", "start").alias("next"))
    reached = reachable(runs).select("file", F.col("start").alias("run"), F.lit(True).alias("reached"))
    links = links.join(reached, ["file", "run"], "left").drop("landed", "enters")
    records = links.filter("reached and whole").select("record.*")

    # payloads that hold a record's first line are put together again from their parts
    owner = F.max(F.when(F.col("reached"), F.col("start"))).over(in_file)
    broken = F.max(F.when(F.col("reached"), F.struct("start", ~F.col("whole")))).over(in_file)["col2"]
    pieces = links.select("file", "start", "part_id", owner.alias("owner"), broken.alias("broken")).filter("broken")
    if pieces.isEmpty():
        return records.withColumn("payload_digest", base32(F.col("payload_digest")))
    texts = parts.select("part_id", "value").join(pieces, "part_id", "left_semi").dropDuplicates(["part_id"])
    whole = pieces.join(texts, "part_id").groupBy("file", "owner").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MARK).alias("value"))
    return (records.unionByName(whole.select(_record(F.col("value")).alias("record")).select("record.*"))
            .withColumn("payload_digest", base32(F.col("payload_digest"))))


def reachable(links: DataFrame) -> DataFrame:
    """The links (``file``, ``start``, ``next``) that can be reached from start
    0 of their file.  Each round doubles the length of the jumps."""
    jumps = links.select("file", "start", "next").checkpoint()
    starts = jumps.select("file", "start")
    reached, known = jumps.filter("start = 0").select("file", "start"), 0
    while (count := reached.count()) > known:
        known = count
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = reached.union(ahead.join(starts, ["file", "start"], "left_semi")).distinct().checkpoint()
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(onward, ["file", "next"]).select("file", "start", F.col("after").alias("next"))
        jumps = jumps.checkpoint()
    return reached


def _record(value: Column) -> Column:
    """What a record's text says; its first line lacks the mark."""
    head = F.substring_index(value, RECORD_END, 1)
    # payloads need not be text, so they are cut out by bytes
    begin = F.octet_length(head) + len(RECORD_END)
    block = F.substring(value.cast("binary"), begin + 1, F.octet_length(value) - begin - len(RECORD_END))
    http = F.substring_index(block.cast("string"), RECORD_END, 1)

    def field(text: Column, name: str, pattern: str) -> Column:
        found = F.regexp_extract(text, rf"\r\n(?i:{name}):[ \t]*{pattern}[ \t]*(?:\r\n|$)", 1)
        return F.when(found != "", found)

    kind = field(head, "WARC-Type", "([A-Za-z]+)")
    revisit = kind == "revisit"
    has_http = F.coalesce(field(head, "Content-Type", r"([^\r\n;]*)[^\r\n]*") == "application/http",
                          kind.isin("response", "revisit", "request"))
    payload = F.when(has_http, F.substring(block, F.octet_length(http) + len(RECORD_END) + 1, F.octet_length(block))
                     ).otherwise(block)
    return F.struct(
        field(head, "WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field(head, "WARC-Record-ID", r"<?([^\r\n>]*)>?").alias("record_id"),
        field(head, "WARC-Date", r"([^\r\n]*)").alias("date"),
        field(head, "WARC-Target-URI", r"([^\r\n]*)").alias("url"),
        kind.alias("record_type"),
        field(head, "WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        F.when(revisit, field(http, "Content-Length", r"(\d{1,18})").cast("long"))
        .otherwise(F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(revisit, field(head, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)"))
        .otherwise(F.sha1(payload)).alias("payload_digest"))
