"""WARC archives: written by Spark, read back by verifying the chain of record boundaries.

Archives are split for reading at every ``WARC/1.0`` line, also at those that are
only text inside a payload. Each such place is a candidate record, whose headers
give the place of its successor. Pointer jumping from the start of each file keeps
the candidates that the chain reaches; the others are payload text.

Defined results: a null payload is an empty one; a null URL or key leaves its header out.
Repeated ids are written and read as that many records. An archive that breaks
off or is damaged yields the records before the damage, whole ones only.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession, Window

from raterollup.llm import sift

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", captured: str = "1970-01-01T00:00:00Z", least_shared: int = 1000) -> None:
    """Write a record per row into ``folder``, which must not exist yet.

    Of rows with equal payloads of at least ``least_shared`` bytes the one with the
    largest key keeps the payload (``response``), the others refer to it (``revisit``).
    """
    rows = pages.select(
        F.col(key).alias("id"), F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20\x7F]", "%20").alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_shared).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit("<urn:x-page:"), F.col(column).cast("string"), F.lit(">"))
    block = F.when(F.col("revisit"), F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "payload"))
    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        F.coalesce(header("WARC-Record-ID", urn("id")), F.lit("")),
        header("WARC-Date", F.lit(captured)),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), header("WARC-Refers-To", urn("holder")))).otherwise(F.lit("")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    copied = sift.may_hold(shared, "digest")  # only payloads that may have copies are shuffled
    joined = rows.where(copied).join(shared, "digest", "left").unionByName(rows.where(~copied), allowMissingColumns=True)
    joined = joined.withColumn("revisit", F.coalesce(F.col("holder") != F.col("id"), F.lit(False)))
    joined.select(record.alias("value")).write.mode("errorifexists").option("lineSep", END).text(folder)


def _pieces(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """The text after each magic line, with its file and its place among the pieces there."""
    raw = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value"
    )
    return raw if files is None else raw.join(files, "file", "left_semi")


def _offsets(pieces: DataFrame) -> DataFrame:
    """Adds ``at``, the byte where a piece's magic line begins; the piece before the first magic line gets a negative one."""
    before = Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("at", F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(before), F.lit(0)) - len(MAGIC))


def candidates(pieces: DataFrame) -> DataFrame:
    """For each piece its headers, the distance to its successor, and its payload's size and digest if whole."""
    head = F.substring_index("value", END, 1)
    field = lambda name, pattern: F.regexp_extract("head", rf"(?im)^{name}:[ \t]*{pattern}[ \t]*\r?$", 1)
    parsed = pieces.withColumns({"bytes": F.octet_length("value").cast("long"), "head": head}).withColumns(
        {"content": field("Content-Length", r"(\d{1,18})").try_cast("long"), "begin": F.octet_length("head") + len(END)}
    )
    body = F.expr("substring(cast(value as binary), begin + 1, cast(least(content, bytes) as int))")
    whole = F.col("begin") + F.col("content") + len(END) <= F.col("bytes")
    return parsed.withColumn("body", F.when(whole, body)).select(
        "file", "block", "place", "bytes",
        (F.col("begin") + F.col("content") + len(MAGIC) + len(END)).alias("span"),
        "begin", "content", whole.alias("whole"),
        field("WARC-Type", r"([\w-]+)").alias("record_type"), F.when(F.col("head").rlike("(?im)^WARC-Record-ID:"), field("WARC-Record-ID", r"<urn:x-page:(.*)>")).alias("id"), field("WARC-Refers-To", r"<urn:x-page:(.*)>").alias("refers_to"),
        *_payload("body"),
    )


def _payload(body: str) -> list:
    """Size and SHA-1 of what follows the HTTP headers in a record's block."""
    payload = f"substring({body}, {len(HTTP) + 1})"
    return [F.expr(f"cast(octet_length({payload}) as long)").alias("payload_bytes"), F.expr(f"sha1({payload})").alias("payload_digest")]


def reachable(links: DataFrame) -> DataFrame:
    """The (file, at) that the links (file, at, next) reach from 0 in each file, by pointer jumping.

    Candidates that each lead to the next one in the file form a run, and a run begins
    anew wherever a link from further back lands. So links between runs end at the first
    candidate of a run, and only runs take part in the jumps. After round k the first 2^k runs
    of each chain are known and each pointer leads 2^k runs on.
    """
    keep, by = sift.Tables(links.sparkSession, "chain"), Window.partitionBy("file").orderBy("at")
    placed = links.withColumns({"follows": F.lag("next").over(by).eqNullSafe(F.col("at")), "leads": F.lead("at").over(by).eqNullSafe(F.col("next"))})
    landings = placed.where("not leads and next is not null").select("file", F.col("next").alias("at")).distinct().withColumn("landing", F.lit(True))
    first = F.when(~F.col("follows") | F.col("landing").isNotNull(), F.col("at"))
    runs = keep(placed.join(landings, ["file", "at"], "left").select("file", "at", "next", F.max(first).over(by).alias("run")))
    ends = keep(runs.groupBy("file", F.col("run").alias("at")).agg(F.max_by("next", "at").alias("next")))
    known = ends.where("at = 0").select("file", "at")
    jump = keep(ends.join(ends.select("file", F.col("at").alias("next")), ["file", "next"], "left_semi").select("file", "at", "next"))
    while not jump.isEmpty():
        known = keep(known.union(known.join(jump, ["file", "at"]).select("file", F.col("next").alias("at"))))
        further = jump.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        jump = keep(jump.join(further, ["file", "next"]).select("file", "at", F.col("far").alias("next")))
    return runs.join(known.select("file", F.col("at").alias("run")), ["file", "run"], "left_semi").select("file", "at")


def read(spark: SparkSession, folder: str, key_type: str = "long") -> DataFrame:
    """A row per record: key, payload_bytes, payload_digest, record_type and refers_to.

    A revisit's payload is that of the record it refers to.
    """
    keep = sift.Tables(spark, "archive-chain")
    found = keep(_offsets(candidates(_pieces(spark, folder))))
    links = found.where("at >= 0").select("file", "at", (F.col("at") + F.col("span")).alias("next"))
    chain = found.join(reachable(links), ["file", "at"], "left_semi")
    records = chain.where("whole")
    split = chain.where("not whole and span is not null").select("file", "at", "begin", "content", "span", "record_type", "id", "refers_to")
    if not split.isEmpty():
        records = records.select(*(columns := ["record_type", "id", "refers_to", "payload_bytes", "payload_digest"])).union(_joined(spark, folder, split).select(*columns))
    records = keep(records.select(F.col("id").cast(key_type), "record_type", F.col("refers_to").try_cast(key_type).alias("refers_to"), "payload_bytes", "payload_digest"))
    held = records.where("record_type = 'response'").join(records.where("refers_to is not null").select(F.col("refers_to").alias("id")).distinct(), "id", "left_semi")
    held = held.groupBy(F.col("id").alias("refers_to")).agg(F.max("payload_bytes").alias("bytes"), F.max("payload_digest").alias("digest"))
    return records.join(held, "refers_to", "left").select(
        "id", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to"
    )


def _joined(spark: SparkSession, folder: str, split: DataFrame) -> DataFrame:
    """Records whose payload holds magic lines: put together again from their pieces."""
    pieces = _offsets(_pieces(spark, folder, split.select("file").distinct()).withColumn("bytes", F.octet_length("value").cast("long")))
    parts = split.join(pieces.select("file", F.col("at").alias("from"), "value"), "file").where("from >= at and from < at + span")
    whole = parts.groupBy("file", "at", "begin", "content", "record_type", "id", "refers_to").agg(
        F.expr(f"array_join(transform(array_sort(collect_list(struct(from, value))), x -> x.value), '{MAGIC}')").alias("value")
    )
    block = whole.where(F.octet_length("value") >= F.col("begin") + F.col("content")).withColumn("body", F.expr("substring(cast(value as binary), begin + 1, cast(content as int))"))
    return block.select("record_type", "id", "refers_to", *_payload("body"))
