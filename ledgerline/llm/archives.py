"""Web pages written as WARC archives that hold each payload once, and read back.

Pages with the same payload need one ``response`` record; the others become
``revisit`` records that refer to it.  The headers are brought together by
payload digest to choose the original, which is then joined back to the pages.
All records get fresh headers with their own ids, lengths and digests.

The archives are plain WARC/1.1 files.  Every record names the archives' own
``warcinfo`` record in its first header field.  Its random id cannot occur in
any payload, so Spark can cut the files there and read a large one in many tasks.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.session import run_folder, table_path

#: Payloads of fewer bytes are always stored: a revisit record would not be shorter.
SHORTEST_SHARED = 100

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    """A page's record id: a UUID made from its number."""
    name = F.sha1(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("-"))))
    return F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header fields, one a line; a null value leaves its field out."""
    lines = (F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in fields)
    return F.concat_ws("\r\n", *lines)


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages as (page_id, url, payload, payload_digest, refers_to); a page without html has an empty payload.

    ``refers_to`` is the smallest page_id with the same payload, where that is another page's.
    Rows that repeat this id, and pages without an id among themselves, all keep their payload.
    """
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    shared = own.where(F.octet_length("payload") >= SHORTEST_SHARED).groupBy("payload_digest").agg(
        F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies")
    )
    originals = saved(shared.where("copies > 1").drop("copies"), "archive-originals")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    return own.join(originals, "payload_digest", "left").select(*own.columns, refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as WARC records to a new folder.

    Spaces and line breaks in urls are percent-encoded; a page without one is filed under its id.
    """
    info, now = f"<urn:uuid:{uuid.uuid4()}>", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    about = "software: ledgerline\r\nformat: WARC File Format 1.1\r\n"
    head = _lines(
        ("WARC-Type", "warcinfo"), ("WARC-Record-ID", info), ("WARC-Date", now),
        ("Content-Type", "application/warc-fields"), ("Content-Length", str(len(about))),
    )
    spark = pages.sparkSession
    warcinfo = spark.range(1, numPartitions=1).select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(END + about)).alias("value"))
    warcinfo.write.text(f"{path}/warcinfo", lineSep=END)

    url = F.coalesce("url", F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("-"))))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("payload"))), F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = _lines(
        ("WARC-Warcinfo-ID", info),
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        ("Page-ID", F.col("page_id")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block")),
    )
    records = with_originals(pages).withColumn("block", block)
    records.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(END), "block").alias("value")).write.text(f"{path}/pages", lineSep=END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: (page_id, url, record_type, payload_digest, payload).

    The digest is the header's; the payload of a revisit record is null (see ``resolved``).
    """
    info = spark.read.text(f"{path}/warcinfo", wholetext=True).select(F.regexp_extract("value", "WARC-Record-ID: (<[^>]*>)", 1)).first()[0]
    records = spark.read.text(f"{path}/pages", lineSep=f"{END}WARC/1.1\r\nWARC-Warcinfo-ID: {info}\r\n")

    def field(head: str, name: str) -> Column:
        return F.regexp_extract(head, f"(?:^|\n){name}: ([^\r]*)", 1)

    def after(head: str, whole: str) -> Column:
        """The bytes behind a header, as many as it says."""
        return F.substring(F.col(whole), F.octet_length(head) + len(END) + 1, field(head, "Content-Length").cast("int"))

    head = records.select(F.substring_index("value", END, 1).alias("head"), F.col("value").cast("binary").alias("record"))
    http = head.withColumn("block", after("head", "record")).withColumn("http", F.substring_index(F.col("block").cast("string"), END, 1))
    kind = field("head", "WARC-Type")
    return http.select(
        F.nullif(field("head", "Page-ID"), F.lit("")).cast("bigint").alias("page_id"), field("head", "WARC-Target-URI").alias("url"),
        kind.alias("record_type"), F.replace(field("head", "WARC-Payload-Digest"), F.lit("sha256:"), F.lit("")).alias("payload_digest"),
        F.when(kind == "response", after("http", "block").cast("string")).alias("payload"),
    )


def resolved(records: DataFrame) -> DataFrame:
    """Every page of ``read_archives`` with its full payload's size and digest: those of the original for a revisit record.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    Size and digest are worked out from the payloads that were read.
    ``refers_to`` is the page that holds a revisit's payload.
    """
    size, digest = F.octet_length("payload").cast("bigint"), F.sha2("payload", 256)
    found = records.select(
        "page_id", size.alias("payload_bytes"), F.coalesce(digest, "payload_digest").alias("payload_digest"), "record_type"
    )
    found = saved(found, "archive-headers")
    originals = found.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= SHORTEST_SHARED)).join(
        found.where("record_type = 'revisit'").select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    originals = saved(
        originals.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("size")), "archive-responses"
    )
    revisits = found.where("record_type = 'revisit'").join(originals, "payload_digest", "left")
    return found.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        revisits.withColumn("payload_bytes", F.col("size")).drop("size")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` as archives, read these back and resolve their revisit records."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return resolved(read_archives(spark, path))
