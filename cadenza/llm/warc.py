"""Web archives (WARC) with an index for looking up single captures.

Pages are written in the order of their reversed-host URL keys (``com,example,www)/path``), each as its own gzip
member. The index has two levels: sorted lines (key, page, offset, length) in compressed blocks, and a small
directory with each block's first and last key and place. A look-up prunes the directory by key, reads one
block's range, searches it by bisection and reads the record's range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import slices

BLOCK_LINES = 256
DIRECTORY = "first_key string, last_key string, index_file string, offset long, length long, archive string"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The URL's host with its labels reversed, then its path and query; control characters are replaced."""
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7f]", "%20")
    host = F.lower(F.regexp_extract(clean, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(clean, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), "#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {''.join(c if c.isprintable() and c != ' ' else '%20' for c in url)}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each page below ``path`` and returns the index directory, which is stored there too.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is a response and the
    others revisit it. Null html is an empty payload, a null URL an empty key; pages with a null id are left out,
    and rows with equal id and payload are each written as responses if theirs is the largest id. ``path`` is a
    folder or URI that all tasks can write to. A task that is run again writes new files; the directory names only
    those of the run that ended.
    """
    spark = pages.sparkSession
    rows = pages.where(pages[id_col].isNotNull()).select(pages[id_col].cast("long").alias("page"), F.coalesce(pages[url_col], F.lit("")).alias("url"),
                                                          F.coalesce(pages[html_col], F.lit("")).alias("html"), url_key(pages[url_col]).alias("key"))
    digest = F.sha1(F.col("html").cast("binary"))
    equal = rows.where(F.octet_length("html") >= min_bytes).groupBy(digest.alias("digest")).agg(F.max("page").alias("keeper"), F.count("*").alias("n"))
    equal.where("n > 1").select("digest", "keeper").write.parquet(f"{path}/equal_payloads")
    keepers = spark.read.parquet(f"{path}/equal_payloads")
    rows = rows.withColumn("sha1", digest).join(keepers, F.col("sha1") == F.col("digest"), "left").select(
        "page", "url", "html", "key", F.when(F.col("keeper") != F.col("page"), F.col("keeper")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name, out, index, at, index_at = f"{folder}/{uuid.uuid4().hex}", None, None, 0, 0
        lines, found = [], []

        def close_block() -> None:
            nonlocal index_at
            data = gzip.compress("\n".join("\t".join(map(str, x)) for x in lines).encode(), 6, mtime=0)
            index.write(data)
            found.append((lines[0][0], lines[-1][0], f"{name}.cdx.gz", index_at, len(data), f"{name}.warc.gz"))
            index_at += len(data)
            lines.clear()

        for batch in slices(batches, "html"):
            if out is None:
                store.create_dir(folder, recursive=True)
                out, index = (store.open_output_stream(f"{name}.{end}", compression=None) for end in ("warc.gz", "cdx.gz"))
            for page, url, html, key, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = html.encode()
                sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                data = gzip.compress(_record(page, url, payload, sha1, refers_to, date), 4, mtime=0)
                out.write(data)
                lines.append((key, page, at, len(data)))
                at += len(data)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            out.close()
            index.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["first_key", "last_key", "index_file", "offset", "length", "archive"])

    ordered = rows.repartitionByRange("key", "page").sortWithinPartitions("key", "page")
    ordered.mapInArrow(write, DIRECTORY).write.parquet(f"{path}/directory")
    return spark.read.parquet(f"{path}/directory")


def read_captures(directory: DataFrame, path: str, url: str | None = None, payload: bool = True) -> DataFrame:
    """The captures of one URL, or all: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, unless left out, ``payload`` (null for revisits). A damaged payload fails."""
    spark, wanted = directory.sparkSession, None
    if url is not None:
        wanted = spark.range(1).select(url_key(F.lit(url))).first()[0]
        directory = directory.where((F.col("first_key") <= wanted) & (F.col("last_key") >= wanted))
    directory = directory.repartition(1 + directory.count() // 4)
    row = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("record_type", T.StringType()),
                        T.StructField("refers_to", T.LongType()), T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
                        *([T.StructField("payload", T.BinaryType())] if payload else [])])
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()][: len(row)]

    def number(urn: str) -> int:
        return int(urn.strip("<>").rsplit(":", 1)[1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        for batch in batches:
            for block in batch.to_pylist():
                with store.open_input_file(block["index_file"]) as index:
                    index.seek(block["offset"])
                    lines = [x.split("\t") for x in gzip.decompress(index.read(block["length"])).decode().split("\n")]
                if wanted is not None:
                    first = bisect_left(lines, wanted, key=lambda x: x[0])
                    lines = [x for x in lines[first:] if x[0] == wanted]
                found = []
                with store.open_input_file(block["archive"]) as archive:
                    for _, _, offset, length in lines:
                        archive.seek(int(offset))
                        head, http, body = gzip.decompress(archive.read(int(length))).split(b"\r\n\r\n", 2)
                        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                        size = int(http.rsplit(b"Content-Length: ", 1)[1])
                        digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                        if refers_to is None:
                            body = body[:size]
                            if base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                                raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
                        found.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], refers_to and number(refers_to),
                                      size, digest, None if refers_to else body))
                if found:
                    columns = list(zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=row.names)

    return directory.mapInArrow(read, row)
