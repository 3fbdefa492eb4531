"""WARC archives: write records with an index, then read records by byte range.

Every writing task puts its records, each compressed on its own, into archive
files and returns an index row per record: file, offset, length, URL and
digest.  Readers start from the index.  They sort the records that they want
by place, join neighbouring byte ranges into one read, and unpack the records.
Archives of a task that was repeated are left unread, as no index row names them.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.session import work_folder

# A payload of this many bytes or more is stored once; equal ones refer to it.
MIN_SHARED_BYTES = 1000
# A task begins another archive when one has reached this size.
ARCHIVE_BYTES = 1 << 30
# Compressed bytes that one reading task gets.
TASK_BYTES = 64 << 20
# Ranges of one archive are read together up to this size and over gaps up to that one.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10

INDEX = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
         "file string, offset long, length long")
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


# Names records of pages without an id.
NO_PAGE = 1 << 127


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NO_PAGE if page_id is None else page_id & (1 << 128) - 1)}>"


def page_of(identifier: str) -> int | None:
    number = uuid.UUID(identifier.strip("<>")).int
    return None if number == NO_PAGE else number - (1 << 128) if number >> 127 else number


def _frame(rows: list[tuple], ddl: str) -> pd.DataFrame:
    """Rows as columns of a schema, with whole numbers kept exact also beside missing ones."""
    fields = [field.split() for field in ddl.split(", ")]
    return pd.DataFrame({name: pd.Series([row[i] for row in rows], dtype="Int64" if kind == "long" else object)
                         for i, (name, kind) in enumerate(fields)})


def pack_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header of its payload, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"),
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: {record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def unpack_record(packed: bytes) -> tuple:
    """Read a record back as a row of ``RECORDS``; a revisit has no payload of its own."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = page_of(fields["WARC-Record-ID"])
    if fields["WARC-Type"] == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return page, "revisit", page_of(fields["WARC-Refers-To"]), size, fields["WARC-Payload-Digest"][5:], None
    return page, "response", None, len(payload), hashlib.sha1(payload).hexdigest(), payload


def _payload(html: Column) -> Column:
    return F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))


def shared_payloads(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``(digest, keeper)`` of payloads that several pages have; the largest page id keeps the payload."""
    digests = pages.filter(F.octet_length(_payload(F.col("html"))) >= min_bytes).select(
        "page_id", F.sha1(_payload(F.col("html"))).alias("digest"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages"))
    return groups.filter("pages > 1").select("digest", "keeper")


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the stored index.

    Archives lie in ``folder/archives``, the index in ``folder/index``.  A NULL
    html is an empty payload and a NULL URL an empty one.  Pages without an id
    revisit a page that has one, where the payload is equal, and else keep
    theirs, as do all pages that share the largest id.  An empty table writes
    an empty index.
    """
    # Stored first, so that the join can split a payload that very many pages have.
    shared_payloads(pages).write.parquet(f"{folder}/shared")
    shared = pages.sparkSession.read.parquet(f"{folder}/shared")
    refers_to = F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper"))
    # Ids travel as text, as whole numbers beside missing ones would lose digits.
    marked = pages.select("page_id", "url", "html", F.sha1(_payload(F.col("html"))).alias("digest")).join(
        shared, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", "digest",
                                         refers_to.cast("string").alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives")
        out, name, offset = None, "", 0
        for frame in frames:
            rows = []
            for page_id, url, html, digest, refers_to in frame.itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/archives/{name}", compression=None)
                page_id, refers_to = (None if i is None else int(i) for i in (page_id, refers_to))
                packed = pack_record(page_id, url or "", (html or "").encode(), digest, refers_to, date)
                out.write(packed)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", refers_to, digest,
                             name, offset, len(packed)))
                offset += len(packed)
            yield _frame(rows, INDEX)
        if out is not None:
            out.close()

    marked.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def joined_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted ``(file, offset, length)`` ranges that lie close together into single reads."""
    file, start, end, parts = None, 0, 0, []
    for name, offset, length in places:
        if name != file or offset - end > GAP_BYTES or offset + length - start > READ_BYTES:
            if parts:
                yield file, start, end, parts
            file, start, parts = name, offset, []
        parts.append((offset - start, length))
        end = offset + length
    if parts:
        yield file, start, end, parts


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that the rows of ``index`` name, as rows of ``RECORDS``.

    Revisits carry the size and digest of the payload that they refer to.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        places = (place for frame in frames for place in frame.itertuples(index=False, name=None))
        for name, start, end, parts in joined_ranges(places):
            with store.open_input_file(f"{root}/archives/{name}") as file:
                data = file.read_at(end - start, start)
            rows = _frame([unpack_record(data[at:at + n]) for at, n in parts], RECORDS)
            yield rows if with_payload else rows.assign(payload=None)

    # Tasks are dealt by what there is to read, not by the size of the index.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInPandas(read, RECORDS)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archive every page, then read all archives back and describe their records."""
    folder = work_folder(spark, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
