"""Web archives (WARC files): writing them from page tables and reading their records back.

Archives are cut at the magic line that starts a record, so many tasks read one file.
The line can also occur inside a page. Each cut therefore is only a candidate record,
with the offset where its successor must start; pointer jumping from the start of each
file keeps the candidates that a chain of successors reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.session import ensure_checkpoint_dir, stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32; five hexadecimal digits make four of its signs."""
    digest = F.sha1(payload)
    signs = []
    for at in range(1, 41, 5):
        bits = F.conv(F.substring(digest, at, 5), 16, 10).cast("int")
        signs += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*signs)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = DATE) -> None:
    """Write one record per page below ``path``, a new folder: one archive file per partition.

    The payload is the HTML in UTF-8, empty where it is null. Of pages with equal
    payloads that with the smallest id is a response, and the others are revisits
    that refer to it and leave the payload out. A null URL is left out of the record.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    digests = stored(rows.select("page_id", base32_sha1(F.col("payload")).alias("digest")), "page-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = stored(
        digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "page-revisits"
    )
    header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END)
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(header, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(MAGIC),
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        F.lit(f"WARC-Date: {date}\r\n"),
        line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]+", "%0A")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit(END),
        F.col("block"),
    )
    (
        rows.withColumn("digest", base32_sha1(F.col("payload"))).join(again, ["page_id", "digest"], "left")
        .withColumn("block", block).select(record.alias("value"))
        .write.option("lineSep", END).text(path)
    )


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut after every magic line, with each segment's file, split, and place within the split."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), "value",
    )


def _parsed(records: DataFrame) -> DataFrame:
    """Fields of records whose text after the magic line is ``value``; ``bytes`` is what a whole record takes."""
    header = lambda name: F.nullif(F.regexp_extract("head", f"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract("head", f"\r\n{name}: <urn:page:(-?[0-9]+)>", 1).try_cast("bigint")
    split = (
        records.withColumn("head", F.substring_index("value", END, 1))
        .withColumn("length", header("Content-Length").try_cast("bigint"))
        .withColumn("block", F.expr("substring(cast(value as binary), octet_length(head) + 5, cast(length as int))"))
        .withColumn("http", F.substring_index(F.col("block").cast("string"), END, 1))
        .withColumn("payload", F.expr("substring(block, octet_length(http) + 5)"))
    )
    revisit = header("WARC-Type") == "revisit"
    return split.select(
        *[c for c in records.columns if c != "value"],
        F.when(F.col("value").contains(END), F.octet_length("head") + F.col("length") + len(MAGIC) + 2 * len(END)).alias("bytes"),
        page("WARC-Record-ID").alias("page_id"), header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.when(revisit, F.regexp_extract("http", "\r\nContent-Length: ([0-9]+)", 1).try_cast("bigint"))
        .otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.regexp_extract("head", "\r\nWARC-Payload-Digest: sha1:([A-Z2-7]+)", 1)).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``start``, ``next``) that the chain from each file's start reaches.

    Candidates that follow on one another form runs. The jumps between runs are
    doubled in length each round, so the rounds grow with the logarithm of the number
    of breaks in a file's chain and not with its records.
    """
    order = Window.partitionBy("file").orderBy("start")
    breaks = F.when(F.coalesce(F.lag("next").over(order) != F.col("start"), F.lit(True)), F.col("start"))
    placed = candidates.select("file", "start", "next", breaks.alias("break")).withColumn("run", F.max("break").over(order)).checkpoint()
    exits = placed.groupBy("file", "run").agg(F.max_by("next", "start").alias("entry"))
    entered = placed.select("file", F.col("start").alias("entry"), F.col("run").alias("to"))
    jumps = exits.join(entered, ["file", "entry"]).select("file", "run", "to", "entry").checkpoint()
    reached = placed.where("start = 0").select("file", "run", F.col("start").alias("entry"))
    while not jumps.isEmpty():
        reached = reached.unionByName(reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")).checkpoint()
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"), F.col("entry").alias("last"))
        jumps = jumps.join(onward, ["file", "to"]).select("file", "run", F.col("beyond").alias("to"), F.col("last").alias("entry")).checkpoint()
    return placed.join(reached, ["file", "run"]).where("start >= entry").select("file", "start")


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of uncompressed archives that ``write_archives`` wrote below ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest``, and with ``payloads`` the payload itself, null for revisits.
    Digests of responses are computed from the payload that was read; size and digest
    of a revisit are those of the full payload it stands for.
    """
    ensure_checkpoint_dir(spark)
    cut = _segments(spark, path)
    scanned = stored(_parsed(cut.withColumn("size", F.octet_length("value").cast("bigint"))).drop("payload"), "archive-records")
    order = Window.partitionBy("file").orderBy("split", "row")
    start = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - len(MAGIC)
    placed = scanned.withColumn("start", start).where("start >= 0").checkpoint()
    found = _reachable(placed.where("bytes is not null").select("file", "start", (F.col("start") + F.col("bytes")).alias("next")))
    records = placed.join(found.withColumn("record", F.col("start")), ["file", "start"], "left")
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    records = records.withColumn("owner", owner).where("owner is not null").checkpoint()
    fields = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    whole = F.col("size") + len(MAGIC) == F.col("bytes")
    if payloads:
        torn = records.select("file", "owner").distinct()
    else:
        torn = records.where((F.col("record") != F.col("start")) | F.col("record").isNull() | ~whole).select("file", "owner").distinct()
    torn = torn.checkpoint()
    if torn.isEmpty():
        return records.select(fields)
    # The payloads of these records hold magic lines: their segments are read again and joined.
    parts = records.join(torn, ["file", "owner"]).select("file", "split", "row", "owner")
    joined = (
        cut.join(parts, ["file", "split", "row"]).groupBy("file", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("split", "row", "value"))).alias("parts"))
        .select(F.array_join("parts.value", MAGIC).alias("value"))
    )
    mended = _parsed(joined)
    if payloads:
        return mended.select(*fields, "payload")
    return records.join(torn, ["file", "owner"], "left_anti").select(fields).unionByName(mended.select(fields))
