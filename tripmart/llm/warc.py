"""A content-addressed archive of WARC records.

An archive is two Parquet tables. `payloads` has every distinct payload once,
compressed by itself as in WARC files, under its SHA-256. `records` has each record's exact header block and the digest
of its payload, or none for a revisit. Joining them gives the original records,
byte for byte.
"""

from __future__ import annotations

import gzip
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DATE = "2024-01-01T00:00:00Z"


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC digests are written: 5 hex digits make 4 characters."""
    digits = F.sha1(data)
    five = lambda i: F.conv(digits.substr(F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
    letter = lambda i: (five(i) / F.pow(F.lit(32), 3 - i % 4)).cast("int") % 32
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.substring(F.lit(_BASE32), letter(i) + 1, F.lit(1))), "")


def payloads(pages: DataFrame) -> DataFrame:
    """`pages` with payload, size and digest, the hex SHA-256 of the payload; a null html is an empty payload."""
    body = pages.withColumn("payload", F.coalesce("html", F.lit("")).cast("binary"))
    return body.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(header, digest): a WARC record for every page, with the digest of its payload, if it has one.

    Of pages with equal payloads of `least_bytes` or more, the one with the
    largest page_id is a response; the others are revisits that refer to it and
    have no payload. Smaller payloads are always responses. A null url is an empty
    target. Rows that share a page_id are told apart only by their payloads.

    Headers need digests and sizes alone, so payloads are never shuffled here.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url")
    body = payloads(pages).select("page_id", url, "size", "digest", sha1_base32(F.col("payload")).alias("sha1"))
    first = body.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"))
    keyed = body.join(first, "digest", "left")
    again = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {_DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("original")))),
        F.concat(F.lit("Content-Length: "), F.when(again, "0").otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
    ]
    return keyed.select(F.concat_ws("\r\n", *lines).cast("binary").alias("header"), F.when(~again & (F.col("size") > 0), F.col("digest")).alias("digest"))


@F.pandas_udf(BinaryType())
def zipped(data: pd.Series) -> pd.Series:
    return data.map(lambda b: gzip.compress(b, 6, mtime=0))


@F.pandas_udf(BinaryType())
def unzipped(data: pd.Series) -> pd.Series:
    return data.map(gzip.decompress, na_action="ignore")


def write_archive(records: DataFrame, bodies: DataFrame, path: str) -> None:
    """Store records (header, digest) and bodies (digest, payload) at a new path, each distinct payload once.

    Payloads are compressed and their repeats dropped before the shuffle, so one
    that very many pages share is no hot key. Empty payloads are not stored.
    """
    records.select("header", "digest").write.parquet(f"{path}/records")
    bodies.where(F.octet_length("payload") > 0).select("digest", zipped("payload").alias("payload")).dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload) of every stored record; a payload that is missing or fails its digest is an error."""
    records = spark.read.schema("header binary, digest string").parquet(f"{path}/records")
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    fault = lambda what: F.raise_error(F.concat(F.lit(f"{what} payload "), F.col("digest"))).cast("binary")
    whole = records.where("digest is not null").join(stored, "digest", "left").withColumn("payload", unzipped("payload"))
    sound = F.when(F.col("payload").isNull(), fault("missing")).when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(fault("damaged"))
    found = whole.select("header", sound.alias("payload"))
    return found.union(records.where("digest is null").select("header", F.lit(b"").alias("payload")))


def record_bytes(header: Column, payload: Column) -> Column:
    """A whole record as it stands in a WARC file."""
    return F.concat(header, payload, F.lit(b"\r\n\r\n"))


def field(header: Column, name: str) -> Column:
    """Value of a named header field, or null."""
    value = F.regexp_extract(header.cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def page_index(records: DataFrame) -> DataFrame:
    """What the headers of page records say, one row per record."""
    number = lambda name: F.regexp_extract(F.coalesce(field(F.col("header"), name), F.lit("")), r"(-?\d+)>?$", 1)
    whole = lambda name: F.when(number(name) != "", number(name)).cast("long")
    return records.select(
        whole("WARC-Record-ID").alias("page_id"),
        whole("X-Payload-Length").alias("payload_bytes"),
        F.regexp_replace(field(F.col("header"), "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        field(F.col("header"), "WARC-Type").alias("record_type"),
        whole("WARC-Refers-To").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("stored_bytes"),
    )


def archive_pages(pages: DataFrame, root: str) -> DataFrame:
    """Write every page to a new archive under `root` and read the archive back."""
    path = f"{root}/warc-{uuid.uuid4().hex}"
    write_archive(page_records(pages), payloads(pages), path)
    return page_index(read_archive(pages.sparkSession, path))
