"""Write web pages as WARC archives and read archives back in parallel.

Readers of a part of a file cannot tell a record's first line from the same bytes inside a
payload. So every occurrence is a candidate with the offset where its record would end, and
only candidates reached from the start of the file by following those offsets are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored

_VERSION = "WARC/1.0\r\n"
#: Payloads from so many bytes are stored once.
LEAST_BYTES = 100
#: Repeated payloads (about 100 bytes each in memory) that are broadcast rather than joined by a shuffle.
BROADCAST_ROWS = 200_000


def write_warc(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into new folder ``path``.

    Of equal payloads of LEAST_BYTES bytes or more the one with the smallest ``page_id`` is stored, the others
    are revisits that name it and the length of its payload. NULL html is an empty payload. Rows that repeat that ``page_id``
    are stored too.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20").alias("url"),
                        body.alias("body"), F.octet_length(body).alias("bytes"), F.sha2(body, 256).alias("digest"))
    first = (rows.where(F.col("bytes") >= LEAST_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    # Few pages repeat as a rule; then a broadcast spares a shuffle of all payloads.
    first = stored(first, "repeated")
    first = F.broadcast(first) if first.count() <= BROADCAST_ROWS else first
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("page_id") > F.col("first"), F.lit(False)))

    def named(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(_VERSION), named("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        F.coalesce(named("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))), F.lit("")),
        named("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", F.col("url")), named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("again"), F.concat(
            named("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
            named("WARC-Payload-Length", F.col("bytes").cast("string")))).otherwise(""),
        named("Content-Length", F.when(F.col("again"), "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"), F.when(F.col("again"), "").otherwise(F.col("body")), F.lit("\r\n\r"))
    # The text writer ends each row with the record's last line feed.
    rows.select(record).write.option("lineSep", "\n").text(path)


def _reachable(found: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the candidates reached from offset 0 of each file, by pointer jumping.

    Each round doubles the distance of a jump and adds what the records so far jump to.
    """
    jumps = stored(found.select("file", "at", "next"), "jumps")
    reached = jumps.where("at = 0").select("file", "at")
    count = 0
    while True:
        reached = stored(reached.union(jumps.join(reached, ["file", "at"]).select("file", F.col("next").alias("at")))
                         .distinct().join(found.select("file", "at"), ["file", "at"], "left_semi"), "reached")
        if (now := reached.count()) == count:
            return reached
        count = now
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("last"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("last").alias("next")), "jumps")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all uncompressed archives under ``path``: ``file``, ``header`` and ``payload`` (binary).

    Files may be of any size and are read in splits. Bytes that no record chain reaches are left out.
    """
    lines = (spark.read.option("lineSep", _VERSION).text(path)
             .select("value", F.monotonically_increasing_id().alias("row"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("split")))
    size = len(_VERSION)
    end = F.instr("value", "\r\n\r\n")
    header = F.when(end > 0, F.substring("value", F.lit(1), end + 3))
    length = F.regexp_extract("header", r"(?i)(?:^|\n)Content-Length: *(\d+)\r", 1)
    length = F.when(length != "", length).try_cast("long")
    order = Window.partitionBy("file").orderBy("split", "row")
    found = (lines.withColumn("header", header).withColumn("bytes", F.octet_length("value"))
             .select("file", "split", "row", "bytes", F.octet_length("header").alias("head"), length.alias("length")))
    # The text before the first line of a record is a row of its own, so offsets are sums over all rows before.
    found = (found.withColumn("at", F.sum(F.col("bytes") + size).over(order) - F.col("bytes") - 2 * size)
             .withColumn("next", F.col("at") + size + F.col("head") + F.col("length") + 4))
    found = stored(found.withColumn("following", F.lead("at").over(order)), "candidates")
    # Where each record ends at the next candidate and the first starts the file, all candidates are records.
    odd = stored(found.where("(at < 0 and bytes > 0) or (at >= 0 and following is not null and not (next <=> following))")
                 .select("file").distinct(), "odd")
    records = lines.join(odd, "file", "left_anti").select("file", "value")
    if not odd.isEmpty():
        marked = found.where("at >= 0").join(odd, "file", "left_semi")
        starts = _reachable(marked).withColumn("start", F.col("at"))
        marked = (marked.join(starts, ["file", "at"], "left")
                  .withColumn("start", F.last("start", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))))
        records = records.union(
            lines.join(marked.where("start is not null").select("file", "split", "row", "at", "start"), ["file", "split", "row"])
            .groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
            .select("file", F.array_join("parts.value", _VERSION).alias("value")))
    return (records.withColumn("header", header).where("header is not null")
            .select("file", "header", F.substring(F.col("value").cast("binary"), F.octet_length("header") + 1,
                                                  F.least(F.coalesce(length, F.lit(0)), F.octet_length("value")).cast("int")).alias("payload")))


def page_records(records: DataFrame) -> DataFrame:
    """What archives written by ``write_warc`` say of each page: its payload's size and digest, and the page it repeats."""
    def field(name: str, value: str) -> Column:
        return F.regexp_extract("header", rf"(?:^|\n){name}: {value}\r", 1)

    again = field("WARC-Type", "(.*?)") == "revisit"
    return records.select(
        F.expr("try_cast(nullif(regexp_extract(header, 'WARC-Record-ID: <urn:page:(-?[0-9]+)>', 1), '') as bigint)").alias("page_id"),
        F.when(again, field("WARC-Payload-Length", r"(\d+)")).otherwise(F.octet_length("payload").cast("string")).cast("long").alias("payload_bytes"),
        F.when(again, field("WARC-Payload-Digest", "sha256:(.*?)")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.expr("try_cast(nullif(regexp_extract(header, 'WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1), '') as bigint)").alias("refers_to"))
