"""Web archives with a two-level capture index.

``write_archives`` writes pages as WARC records, one compressed member each,
with a payload stored once and referred to afterwards.  ``build_index`` sorts
the captures by reversed-host key into compressed blocks.  Each index file ends
with a directory of its blocks (first key, place), and a short table of the
files gives the first key of each.  ``find_captures`` looks a key up by two
binary searches, one in the table and one in a directory, and then reads one
block by its byte range; ``read_records`` reads the records the same way.

Folders are opened with ``pyarrow.fs``, so that they may lie in any shared
store it knows.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import NO_ID, id_or_last, stored
from vigia.session import work_folder

# Payloads of at least this many bytes are stored once.
SHARED_BYTES = 100
BLOCK_LINES = 1000
# A new archive file is begun beyond this size.
ARCHIVE_BYTES = 1 << 30

_CAPTURES = "url_key string, record_id long, archive string, offset long, length long"
_RECORDS = ("record_id long, url string, record_type string, refers_to long, payload binary, "
            "payload_bytes long, payload_digest string")
_BREAKS = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: Column) -> Column:
    """Reversed host, then the path: pages of a site, and sites of a domain, lie together.

    Scheme, user, port and fragment do not count; a missing address has an empty key.
    """
    rest = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), r"(?s)#.*$", "")
    host = F.regexp_replace(F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*", 0), r"^.*@", ""), r":\d*$", "")
    path = F.regexp_replace(rest, r"^[^/?]*/?", "")
    key = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")/"), path)
    return F.when(rest == "", "").otherwise(key)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def _record(kind: str, number: int | None, url: str, date: str, digest: str, refers_to: int | None, payload: bytes) -> bytes:
    """One WARC record; a revisit holds the HTTP header of the payload it refers to."""
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    extra = ""
    if kind == "revisit":
        extra = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                 f"WARC-Refers-To: {name(refers_to)}\r\n")
    else:
        block += payload
    # An address with white space or control characters would break the header line.
    target = _BREAKS.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name(number)}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{extra}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Write one record per row and return where each is.

    Of records with equal payloads of at least ``shared_bytes`` bytes, the one
    with the smallest id holds the payload and the others are revisits of it;
    shorter payloads are stored every time.  A null payload is empty, a null
    id counts as the largest, and repeated rows of the smallest id all hold
    the payload.  Archives are named by chance: one that a lost task left
    behind is never referred to.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = (pages.select(id_or_last(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    # Storing the few digests that repeat lets Spark split a very common one in the join.
    first = stored(rows.where(F.octet_length("payload") >= shared_bytes).groupBy("digest")
                   .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"), "payloads")
    rows = rows.join(first, "digest", "left").select(
        "id", "url", "digest", "first", url_key(F.col("url")).alias("url_key"),
        F.when(F.col("first") < F.col("id"), F.lit(None)).otherwise(F.col("payload")).alias("payload"),
        F.octet_length("payload").alias("bytes"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        out, name = None, ""
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                number = None if row["id"] == NO_ID else row["id"]
                if row["payload"] is None:
                    data = _record("revisit", number, row["url"], date, row["digest"], row["first"], b"\0" * row["bytes"])
                else:
                    data = _record("response", number, row["url"], date, row["digest"], None, row["payload"])
                at = out.tell()
                out.write(_gzip(data))
                captures.append((row["url_key"], number, name, at, out.tell() - at))
            if captures:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i != 1 else pa.array(c, pa.int64())
                                                  for i, c in enumerate(zip(*captures))],
                                                 names=["url_key", "record_id", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, _CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple[str, str, int, int]]:
    """Write the sorted index and return the table of its files: first key, name, and place of the directory.

    The table has one row per partition of the sort, however many captures
    there are.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name = f"{uuid.uuid4().hex}.index"
        directory, lines = [], []
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            def flush() -> None:
                at = out.tell()
                out.write(zlib.compress("\n".join(json.dumps(line) for line in lines).encode()))
                directory.append((lines[0][0], at, out.tell() - at))
                lines.clear()

            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(row)
                    if len(lines) == block_lines:
                        flush()
            if lines:
                flush()
            at = out.tell()
            out.write(zlib.compress(json.dumps(directory).encode()))
            length = out.tell() - at
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name]), pa.array([at]), pa.array([length])],
                                             names=["first_key", "file", "offset", "length"])

    order = ["url_key", "archive", "offset"]  # one very common key spreads over several files
    files = stored(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(write, "first_key string, file string, offset long, length long"), "index-files")
    return sorted(tuple(r) for r in files.collect())


def _read(system: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as source:
        return source.read_at(length, offset)


def _candidates(firsts: list[str], key: str) -> range:
    """Entries, sorted by first key, that may hold ``key``: it may begin in the one before its first match."""
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def find_captures(keys: DataFrame, folder: str, table: list[tuple[str, str, int, int]]) -> DataFrame:
    """All captures of the ``url_key`` values in ``keys``, each once."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        firsts = [row[0] for row in table]

        @lru_cache(maxsize=16)
        def directory(i: int) -> tuple[list[str], list]:
            rows = json.loads(zlib.decompress(_read(system, f"{path}/{table[i][1]}", *table[i][2:])))
            return [r[0] for r in rows], rows

        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                for i in _candidates(firsts, key):
                    heads, rows = directory(i)
                    found += [(key, table[i][1], *rows[j][1:]) for j in _candidates(heads, key)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["url_key", "file", "offset", "length"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        current, lines, heads = None, [], []
        for batch in batches:
            found = []
            for key, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (file, offset):
                    current = (file, offset)
                    lines = [json.loads(x) for x in zlib.decompress(_read(system, f"{path}/{file}", offset, length)).decode().split("\n")]
                    heads = [x[0] for x in lines]
                found += lines[bisect_left(heads, key):bisect_right(heads, key)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i != 1 else pa.array(c, pa.int64())
                                                  for i, c in enumerate(zip(*found))],
                                                 names=["url_key", "record_id", "archive", "offset", "length"])

    wanted = keys.select(F.coalesce("url_key", F.lit("")).alias("url_key")).distinct().orderBy("url_key")
    return (wanted.mapInArrow(blocks, "url_key string, file string, offset long, length long")
            .repartition("file", "offset").sortWithinPartitions("file", "offset", "url_key").mapInArrow(search, _CAPTURES))


def _parse(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields[name][len("<urn:page:"):-1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), fields["WARC-Target-URI"], "revisit", number("WARC-Refers-To"), None, size, digest
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], "response", None, payload, size, digest


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places, each read by its byte range and checked against its digest.

    A revisit has no ``payload`` of its own; its size and digest are those of
    the record it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for archive, offset, length in zip(*(batch.column(c).slice(start, 500).to_pylist() for c in ("archive", "offset", "length"))):
                    if archive != name:
                        if source is not None:
                            source.close()
                        name, source = archive, system.open_input_file(f"{path}/{archive}")
                    rows.append(_parse(zlib.decompress(source.read_at(length, offset), 31)))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])
        if source is not None:
            source.close()

    order = ["archive", "offset"]  # neighbours in a file are read together
    return captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, look every address up in the index, and report the records read back."""
    folder = folder or work_folder(spark, "archives")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    table = build_index(write_archives(pages, folder), folder)
    found = find_captures(pages.select(url_key(F.col("url")).alias("url_key")), folder, table)
    return read_records(found, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
