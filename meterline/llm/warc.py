"""Web archives without repeated payloads.

Pages are written as WARC 1.1 records. Of pages with equal payloads only the
first is stored as a response; the others become revisit records that refer to
it. Only headers are shuffled to find them: digest, length, page id and url.
Revisit records are made of headers alone; payloads stay where they are read
while the list of revisits is small enough to be sent to every task.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.llm.tables import read, saved
from meterline.session import fresh_dir

NEW_LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
# Payloads up to so many bytes, and how many of them go into one file: a file has
# 256 MB before compression at most, or a single longer record.
FILE_CLASSES = ((65_536, 4_096), (4_194_304, 64), (2_147_483_647, 1))
BATCH_BYTES = 1 << 25


def with_headers(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of ``pages`` with ``payload_bytes`` and
    ``payload_digest`` (SHA-256 in hex). A null html is an empty payload."""
    filled = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    content = F.encode("html", "UTF-8")
    return filled.select("*", F.octet_length(content).cast("bigint").alias("payload_bytes"), F.sha2(content, 256).alias("payload_digest"))


def find_revisits(headers: DataFrame, min_bytes: int = 100) -> DataFrame:
    """The rows of ``headers`` that repeat another page's payload, with
    ``refers_to`` and ``refers_to_url``.

    Of equal payloads of at least ``min_bytes`` the one with the smallest
    ``page_id`` is the original; the others refer to it. A page without an id
    is never an original. Rows that share the original's id are all originals.
    """
    long = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = (long.where("page_id is not null").groupBy("payload_digest")
                 .agg(F.min(F.struct("page_id", "url")).alias("first")))
    return (long.join(originals, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("first.page_id")))
            .select(*headers.columns, F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_to_url")))


def _header(name: str, value: Column) -> Column:
    """A header line; none for a null value. Line breaks in the value are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(NEW_LINE)), F.lit(""))


def warc_record(date: str) -> Column:
    """The text of a page's record, from its headers, ``html`` and what it refers to."""
    revisit = F.col("refers_to").isNotNull()
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(NEW_LINE * 2))
    block = F.when(revisit, head).otherwise(F.concat(head, "html"))
    name = lambda page_id: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{NEW_LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("page_id")),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        _header("WARC-Refers-To", F.when(revisit, name("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.when(revisit, F.col("refers_to_url"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(NEW_LINE), block)


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 100) -> None:
    """Write ``pages`` to gzip-compressed WARC files in folders of the new folder ``path``.

    Records are text, so Spark's text writer makes the files: it commits them
    as a whole, on any file system. Long pages have files of their own, with
    fewer records. ``date`` is the records' WARC-Date.
    """
    headed = with_headers(pages)
    headers = saved(headed.drop("html"), "page-headers")
    revisits = saved(find_revisits(headers, min_bytes), "revisits")
    # Whether a page is a revisit depends on its id and payload alone.
    again = revisits.select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"))
    first = headed.join(again, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("payload_digest") == F.col("_digest")), "left_anti")
    first = first.withColumns({"refers_to": F.lit(None).cast("bigint"), "refers_to_url": F.lit(None).cast("string")})

    def write(records: DataFrame, name: str, per_file: int) -> None:
        (records.select(warc_record(date)).write.option("lineSep", NEW_LINE * 2).option("compression", "gzip")
         .option("maxRecordsPerFile", per_file).text(f"{path}/{name}"))

    write(revisits.withColumn("html", F.lit("")), "revisits", FILE_CLASSES[0][1])
    shortest = 0
    for longest, per_file in FILE_CLASSES:
        sized = F.col("payload_bytes").between(shortest, longest)
        if not headers.where(sized).isEmpty():
            write(first.where(sized), f"responses-to-{longest}-bytes", per_file)
        shortest = longest + 1


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        yield (headers := _headers(stream)), stream.read(int(headers["content-length"]))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode("utf-8").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and
    ``html`` (null for revisits). The digest and length of a response are
    those of the payload read; a revisit has those of the page it repeats."""

    def records(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                out, held = [], 0
                for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    http = io.BytesIO(block)
                    http.readline()
                    length = int(_headers(http)["content-length"])
                    payload = http.read() if headers["warc-type"] == "response" else None
                    digest = headers["warc-payload-digest"].removeprefix("sha256:") if payload is None else hashlib.sha256(payload).hexdigest()
                    out.append((headers["warc-record-id"].removeprefix(f"<{ID_PREFIX}").rstrip(">"), headers.get("warc-target-uri"),
                                headers["warc-type"], headers.get("warc-refers-to", "").removeprefix(f"<{ID_PREFIX}").rstrip(">"), digest,
                                length if payload is None else len(payload), None if payload is None else payload.decode("utf-8")))
                    held += len(block)
                    if len(out) == 500 or held > BATCH_BYTES:
                        yield pd.DataFrame(out, columns=columns)
                        out, held = [], 0
                yield pd.DataFrame(out, columns=columns)

    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"]
    found = (spark.read.format("binaryFile").load(f"{path}/*").select("content")
             .mapInPandas(records, "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, html string"))
    number = lambda c: F.when(F.col(c) != "", F.col(c).cast("bigint")).alias(c)
    return found.select(number("page_id"), "url", "record_type", number("refers_to"), "payload_digest", "payload_bytes", "html")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to fresh archives and list the records read back."""
    path = fresh_dir(spark, "archives")
    write_archives(read(spark, folder, "pages"), path, date="2026-01-01T00:00:00Z")
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
