"""Writing pages to WARC archives and reading them back as chunk rows.

A record is written as one row per chunk: the first chunk is the response record,
later ones are the standard's continuation records, so no archive holds a record
larger than a chunk and any Spark text reader can split the files. Pages with equal
payloads are stored once; the others become revisit records.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
#: What readers cut at. It begins with its only line feed but the last, so a reader that has
#: followed it in vain has not passed the beginning of another one.
_START = "\n" + VERSION
#: Cuts a chunk inside any text that would be taken for the start of a record, also where the
#: line end comes from the blank lines after the chunk.
_FALSE_START = r"(?<=WARC)(?=/1\.1(?:\r\n|\z))"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _chunks(payload: Column, size: int) -> Column:
    count = F.greatest(F.ceil(F.length(payload) / size), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substr(payload, i * size + 1, F.lit(size)))
    split = F.flatten(F.transform(cut, lambda part: F.split(part, _FALSE_START, -1)))
    short = F.length(payload) <= size
    return F.when(payload.contains("WARC/1.1"), split).when(short, F.array(payload)).otherwise(cut)


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", chunk_chars: int = 1 << 20) -> None:
    """Write every page to archives in ``folder``; a null html is an empty payload.

    Of the pages with equal payloads that with the smallest id is the response, the
    others are revisits that name it. Only digests are grouped, never payloads."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    page = pages.select(F.col(id_col).alias("page"), F.regexp_replace(url_col, r"[\r\n]+", " ").alias("url"),
                        payload.alias("payload"), base32_sha1(payload).alias("digest"))
    # stored, so that Spark knows its size and can split a very common payload
    page.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("copies")) \
        .where("copies > 1").drop("copies").write.parquet(f"{folder}-shared")
    shared = pages.sparkSession.read.parquet(f"{folder}-shared")
    revisit = F.coalesce(F.col("page") != F.col("first"), F.col("first").isNotNull())
    typed = page.join(shared, "digest", "left").select(
        "*", revisit.alias("revisit"), F.octet_length("payload").alias("bytes"))
    blocks = F.when(F.col("revisit"), F.array(F.lit(""))).otherwise(_chunks(F.col("payload"), chunk_chars))
    rows = typed.select("page", "url", "digest", "first", "revisit", "bytes", blocks.alias("blocks")) \
        .select("*", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("chunk", "block"))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(">"))
    first, many = F.col("chunk") == 0, F.col("parts") > 1
    kind = F.when(F.col("revisit"), "revisit").when(first, "response").otherwise("continuation")
    record = F.concat(
        F.lit(VERSION), _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(first, name).otherwise(
            F.concat(F.expr("substring(name, 1, length(name) - 1)"), F.lit(":"), F.col("chunk") + 1, F.lit(">")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        _header("WARC-Segment-Number", F.when(many, F.col("chunk") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.col("name"))),
        _header("Payload-Length", F.col("bytes")),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(_END), F.col("block"))
    rows.withColumn("name", name).select(record.alias("value")).write.option("lineSep", _END).text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``, one row per chunk: page, url, record_type,
    refers_to, chunk (0 for the first), segmented, digest and payload_bytes as declared, data."""
    first = F.startswith("value", F.lit(VERSION))  # the others lost theirs to the separator
    value = F.when(first, F.substr("value", F.lit(len(VERSION) + 1))).otherwise(F.col("value"))
    raw = spark.read.option("lineSep", _START).text(folder).select(value.alias("value"))
    at = F.instr("value", _END)
    parts = raw.select(F.substr("value", F.lit(1), at + 1).alias("head"), F.substr("value", at + 4).alias("body"))
    parts = parts.withColumn("block_bytes", F.regexp_extract("head", r"\nContent-Length: (\d+)", 1).cast("int"))

    def header(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)
        return F.when(found != "", found)

    owner = F.coalesce(header("WARC-Segment-Origin-ID", "<urn:page:([^:>]*)"), header("WARC-Record-ID", "<urn:page:([^:>]*)"))
    return parts.select(
        owner.cast("long").alias("page"), header("WARC-Target-URI").alias("url"), header("WARC-Type").alias("record_type"),
        header("WARC-Refers-To", "<urn:page:([^>]*)").cast("long").alias("refers_to"),
        F.coalesce(header("WARC-Segment-Number").cast("int") - 1, F.lit(0)).alias("chunk"),
        header("WARC-Segment-Number").isNotNull().alias("segmented"),
        header("WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("digest"),
        header("Payload-Length").cast("long").alias("payload_bytes"),
        # what follows the block is the blank lines that end it, less what the reader cut at
        F.expr("substring(body, 1, length(body) - octet_length(body) + block_bytes)").alias("data"))


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from its chunks in order; holds a running digest, never a payload."""
    record, last, sha, size = None, -1, hashlib.sha1(), 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"page": record[0], "payload_bytes": size, "digest": b32encode(sha.digest()).decode()}],
            schema=pa.schema([("page", pa.int64()), ("payload_bytes", pa.int64()), ("digest", pa.string())]))

    for batch in batches:
        for page, declared, chunk, data in zip(*(batch.column(c) for c in ("page", "digest", "chunk", "data"))):
            key = (page.as_py(), declared.as_py())
            if key != record:
                if record is not None:
                    yield row()
                record, last, sha, size = key, -1, hashlib.sha1(), 0
            if chunk.as_py() == last:  # the same page row was written twice
                continue
            last = chunk.as_py()
            block = data.as_buffer()
            sha.update(block)
            size += len(block)
    if record is not None:
        yield row()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: page, payload_bytes, digest,
    record_type (response or revisit) and refers_to.

    Length and digest of a response are computed from its data. Records in one chunk
    are digested where they are read; the chunks of longer ones are sorted by record
    and streamed. A revisit has the length and digest of the payload it refers to."""
    chunks = read_chunks(spark, folder)
    single = chunks.where(~F.col("segmented")).select(
        "page", F.when(F.col("record_type") == "revisit", F.col("payload_bytes")).otherwise(
            F.octet_length("data").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(base32_sha1(F.col("data"))).alias("digest"),
        "record_type", "refers_to")
    long = chunks.where("segmented").select("page", "digest", "chunk", "data") \
        .repartition("page", "digest").sortWithinPartitions("page", "digest", "chunk") \
        .mapInArrow(_digest_chunks, "page long, payload_bytes long, digest string")
    return single.unionByName(long.select("*", F.lit("response").alias("record_type"),
                                          F.lit(None).cast("long").alias("refers_to")))
