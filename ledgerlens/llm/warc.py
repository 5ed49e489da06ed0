"""WARC archives written and read by Spark's own file sources.

Reading splits files at every occurrence of the record magic, wherever tasks
begin. Some occurrences are text inside a payload. Each candidate names its
successor through its declared length, and only the candidates on the chain that
starts at the file's first byte are records. The chain is followed by pointer
jumping, over stretches of candidates that already point at their neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, table_path

MAGIC = "WARC/1."
BREAK = "\r\n"
BLANK = BREAK + BREAK
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of binary data, the digest form of WARC headers."""
    digest = F.sha1(payload)
    quads = [F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(q, s).bitwiseAND(31) + 1, F.lit(1)) for q in quads for s in (15, 10, 5, 0)])


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add payload, payload_digest and refers_to, the smallest page with an equal payload of at least `least_bytes`."""
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = stored(pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest")), "digests")
    firsts = digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    # Few pages are copies as a rule. Stored, their number is known, and Spark broadcasts them only if they are small.
    copies = stored(digests.join(firsts.where("n > 1"), "payload_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct(), "revisits")
    return pages.join(copies, "page_id", "left")


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> str:
    """Write a record per page (page_id, url, html) to new archive files.

    Of pages with equal payloads the one with the smallest page_id is a
    response, the others are revisits of it. Payloads shorter than `least_bytes`
    are all responses. A null html is an empty payload and a null url an empty
    one; a page without page_id is a response whose record id has no number.
    Other columns are ignored.
    """
    rows = with_revisits(pages, least_bytes)
    payload = F.encode(F.col("html"), "UTF-8")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.octet_length(payload), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    # White space inside a header value would end the header early, and the magic would cut the record there.
    url = F.replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"), F.lit(MAGIC), F.lit(f"%{ord(MAGIC[0]):X}{MAGIC[1:]}"))
    headers = F.concat(
        F.lit(f"{MAGIC}0{BREAK}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{BREAK}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{BREAK}WARC-Target-URI: "), url,
        F.lit(f"{BREAK}WARC-Date: 1970-01-01T00:00:00Z{BREAK}WARC-Payload-Digest: sha1:"), base32_sha1(payload),
        F.when(revisit, F.concat(F.lit(f"{BREAK}WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit(f"{BREAK}Content-Type: application/http; msgtype=response{BREAK}Content-Length: "), F.octet_length(block), F.lit(BLANK),
    )
    rows.select(F.concat(headers, block)).write.option("lineSep", BLANK).text(path)
    return path


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """The text after every occurrence of the magic, by file, split and place; the first of a file is what precedes any magic."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), "value"
    )


def header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)


def located(pieces: DataFrame) -> DataFrame:
    """Byte offset of each candidate (its magic) and of the record that should follow it."""
    at_split = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at_file = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    width = F.col("size") + len(MAGIC)
    base = pieces.groupBy("file", "split").agg(F.sum(width).alias("n")).withColumn("base", F.coalesce(F.sum("n").over(at_file), F.lit(0))).drop("n")
    inside = pieces.withColumn("inside", F.coalesce(F.sum(width).over(at_split), F.lit(0)))
    # A file's first piece has no magic before it, so every later one starts that much earlier.
    offset = F.col("base") + F.col("inside") - len(MAGIC)
    return inside.join(base, ["file", "split"]).withColumn("offset", offset).where("offset >= 0").withColumn("follows", F.col("offset") + len(MAGIC) + F.col("declared"))


def on_chain(found: DataFrame) -> DataFrame:
    """Keep the candidates that the chain of successors from byte 0 of their file reaches."""
    spark = found.sparkSession
    in_file = Window.partitionBy("file").orderBy("offset")
    near = found.withColumn("neighbour", F.lead("offset").over(in_file))
    jumps = near.where("follows IS NOT NULL AND neighbour IS NOT NULL AND follows != neighbour")
    targets = jumps.select("file", F.col("follows").alias("offset"), F.lit(True).alias("target")).distinct()
    marked = near.join(targets, ["file", "offset"], "left")
    # A stretch begins at the first byte, at a jump's target and after any candidate that doesn't point at its neighbour.
    points = F.coalesce(F.lag(F.coalesce(F.col("follows") == F.col("neighbour"), F.lit(False))).over(in_file), F.lit(False))
    starts = F.when(~points | F.col("target").isNotNull(), F.col("offset"))
    stretches = stored(marked.withColumn("stretch", F.last(starts, True).over(in_file)), "warc-stretches")
    links = stretches.groupBy("file", "stretch").agg(F.max_by("follows", "offset").alias("to"))
    links = links.join(links.select("file", F.col("stretch").alias("to")), ["file", "to"], "left_semi").select("file", "stretch", "to")
    reached, links = links.sparkSession.createDataFrame([], "file string, stretch long"), stored(links, "warc-links")
    reached = stored(stretches.where("stretch = 0").select("file", "stretch").distinct(), "warc-reached")
    known = reached.count()
    while not links.isEmpty():
        onward = reached.join(links, ["file", "stretch"]).select("file", F.col("to").alias("stretch"))
        reached = stored(reached.union(onward).distinct(), "warc-reached")
        now = reached.count()
        if now == known:
            break
        known = now
        further = links.select("file", F.col("stretch").alias("to"), F.col("to").alias("end"))
        links = stored(links.join(further, ["file", "to"]).select("file", "stretch", F.col("end").alias("to")), "warc-links")
    return stretches.join(reached, ["file", "stretch"], "left_semi")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records of all archives under a path.

    Returns record_id, record_type, refers_to, target_uri, payload_digest as
    declared, and payload_bytes and found_digest of the payload as read; for a
    revisit, which has none, these are null. Magic inside payloads starts no record.
    """
    raw = candidates(spark, path).withColumn("parts", F.split("value", BLANK, 3)).withColumn("head", F.col("parts")[0])
    length = header("Content-Length").try_cast("long")
    declared = F.octet_length("head") + len(BLANK) + length + len(BLANK)
    payload = F.encode(F.coalesce(F.col("parts")[2], F.lit("")), "UTF-8")
    whole = F.octet_length("value") == F.col("declared")
    body = F.substring(payload, F.lit(1), F.greatest(F.octet_length(payload) - len(BLANK), F.lit(0)))
    scanned = raw.withColumn("declared", F.when(F.length(header("WARC-Type")) > 0, declared)).select(
        "file", "split", "place", F.octet_length("value").cast("long").alias("size"), F.md5("value").alias("digest"), "declared",
        header("WARC-Type").alias("record_type"), header("WARC-Record-ID").alias("record_id"), header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Target-URI").alias("target_uri"), F.regexp_replace(header("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.when(whole, F.octet_length(body)).cast("long").alias("payload_bytes"), F.when(whole, base32_sha1(body)).alias("found_digest"),
    )
    found = located(stored(scanned, "warc-candidates"))
    records = stored(on_chain(found).drop("stretch", "neighbour", "target"), "warc-records")
    cut = records.where("size != declared")
    if not cut.isEmpty():
        records = records.where("size = declared").unionByName(rejoined(spark, path, found, cut))
    plain = records.where(F.col("record_type").isin("response", "revisit"))
    response = F.col("record_type") == "response"
    return plain.select(
        "record_id", "record_type", F.when(~response, F.col("refers_to")).alias("refers_to"), "target_uri", "payload_digest",
        F.when(response, F.col("payload_bytes")).alias("payload_bytes"), F.when(response, F.col("found_digest")).alias("found_digest"),
    )


def rejoined(spark: SparkSession, path: str, found: DataFrame, cut: DataFrame) -> DataFrame:
    """Complete the records whose payload holds the magic and so came in several pieces.

    The files are read again for the pieces' text. Spark may split them otherwise by
    then, so pieces are known by their content.
    """
    own = cut.select("file", F.col("offset").alias("record"), "follows")
    pieces = found.select("file", "digest", "offset").join(own, "file").where("offset >= record AND offset < follows")
    pieces = stored(pieces.select("file", "digest", "offset", "record"), "warc-pieces")
    texts = candidates(spark, path).select("file", F.md5("value").alias("digest"), "value")
    texts = texts.join(pieces.select("file", "digest").distinct(), ["file", "digest"], "left_semi").dropDuplicates(["file", "digest"])
    texts = texts.join(pieces, ["file", "digest"]).groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("all"))
    parts = F.split(F.array_join(F.col("all.value"), MAGIC), BLANK, 3)
    body = F.encode(F.coalesce(parts[2], F.lit("")), "UTF-8")
    body = F.substring(body, F.lit(1), F.greatest(F.octet_length(body) - len(BLANK), F.lit(0)))
    made = texts.select("file", F.col("record").alias("offset"), F.octet_length(body).cast("long").alias("payload_bytes"), base32_sha1(body).alias("found_digest"))
    return cut.drop("payload_bytes", "found_digest").join(made, ["file", "offset"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each page's record and payload."""
    pages = read_table(spark, table_path(data_dir, "pages"), ["page_id", "url", "html"])
    records = stored(read_warc(spark, write_warc(pages, work_path(spark, "warc"))), "warc-read")
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = records.select(number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"), "payload_bytes", "found_digest")
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    firsts = records.where("record_type = 'response'").select("page_id", "payload_bytes", F.col("found_digest").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    seen = firsts.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return firsts.unionByName(revisits.join(seen, "refers_to"))
