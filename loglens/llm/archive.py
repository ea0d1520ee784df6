"""Web archives (WARC) of pages, with a two-level index of captures.

Each task writes its pages as one archive of separately compressed records. A
page whose payload another page has too is a "revisit" that refers to that page.
The index has one line per capture, sorted by URL with the host reversed, in
compressed blocks. A sparse directory lists each block's first line and place.
To find a capture, the directory is searched for its block, the block is read
and searched for the line, and that gives the record's place in its archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loglens.llm.store import Scratch
from loglens.llm.url_filter import url_host
from loglens.workdir import file_system, join_path

#: The directory never has many more blocks than this; blocks grow with the index instead.
MAX_BLOCKS = 1 << 16
MIN_BLOCK_LINES = 3000
#: Longer URLs are cut in the index and told apart by a hash.
LONGEST_KEY = 200
_LEVEL = 4
_RECORD_ID = "urn:page:"


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: host in reverse order, rest of the URL, and page id; no blanks in the URL."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*(.*)\z", 1), F.lit(""))
    key = F.regexp_replace(F.concat(host, F.lit(")"), rest), r"[\s\x00-\x20]", "%20")
    short = F.when(F.length(key) <= LONGEST_KEY, key).otherwise(
        F.concat(F.substring(key, 1, LONGEST_KEY), F.sha1(key))
    )
    return F.concat_ws(" ", short, F.lpad(F.coalesce(page_id.cast("string"), F.lit("-")), 20, "0"))


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: list[tuple[str, str]], first: str) -> bytes:
    return "".join([first + "\r\n", *(f"{k}: {v}\r\n" for k, v in lines), "\r\n"]).encode()


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """One compressed WARC record; with `refers_to` a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    http = _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))],
        "HTTP/1.1 200 OK",
    )
    body = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{_RECORD_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~|^`{}\"<>\\")),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields += [("WARC-Profile", profile), ("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>")]
    return gzip.compress(_header(fields, "WARC/1.1") + body + b"\r\n\r\n", _LEVEL, mtime=0)


def read_record(compressed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record; a revisit has no payload."""
    head, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
    http, _, payload = body[:-4].partition(b"\r\n\r\n")
    fields = [dict(x.split(": ", 1) for x in part.decode().split("\r\n")[1:]) for part in (head, http)]
    return fields[0], fields[1], payload


def write_archives(pages: DataFrame, scratch: Scratch, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all rows of `pages` (page_id, url, html); returns the captures.

    Of the pages with one payload, that with the largest `page_id` keeps it and
    the others refer to it. Payloads under `min_revisit_bytes` are always kept.
    Captures have `key`, `file`, `start` and `size`. A task that is run again
    writes a new file; only files of finished tasks are listed.
    """
    folder = join_path(scratch.path, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    shared = (
        digests.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    )
    # Only ids and digests move to find the revisits; pages then move once.
    revisits = (
        digests.join(shared, "digest").filter("page_id < refers_to")
        .groupBy(F.col("page_id").alias("id"), F.col("digest").alias("same")).agg(F.max("refers_to").alias("refers_to"))
    )
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
        capture_key(pages["url"], pages["page_id"]).alias("key"),
    )
    joined = rows.join(revisits, (rows["page_id"] == revisits["id"]) & (rows["digest"] == revisits["same"]), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        name, out, at = f"{uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            places = []
            for key, page_id, url, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                record = warc_record(page_id, url, body, refers_to, date)
                out.write(record)
                places.append({"key": key, "file": name, "start": at, "size": len(record)})
                at += len(record)
            yield pa.RecordBatch.from_pylist(places, schema=_PLACE)
        if out is not None:
            out.close()

    chosen = joined.select("key", rows["page_id"].cast("bigint"), "url", "payload", "refers_to")
    return scratch.keep(chosen.mapInArrow(write, "key string, file string, start bigint, size bigint"), "captures")


_PLACE = pa.schema([("key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])


def write_index(captures: DataFrame, scratch: Scratch) -> DataFrame:
    """Write the index of `captures`; returns its directory, which is `_PLACE`-shaped too.

    Captures are dealt to sorted ranges, each written as one file of blocks.
    """
    folder = join_path(scratch.path, "index")
    lines = max(MIN_BLOCK_LINES, -(-captures.count() // MAX_BLOCKS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        name, blocks, at = f"{uuid4().hex}.cdx.gz", [], 0
        system.create_dir(base, recursive=True)
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:

            def close(block: list[tuple]) -> None:
                nonlocal at
                packed = gzip.compress("\n".join(" ".join(map(str, x)) for x in block).encode(), _LEVEL)
                out.write(packed)
                blocks.append({"key": block[0][0], "file": name, "start": at, "size": len(packed)})
                at += len(packed)

            block: list[tuple] = []
            for batch in batches:
                for line in zip(*(c.to_pylist() for c in batch.columns)):
                    block.append(line)
                    if len(block) == lines:
                        close(block)
                        block = []
            if block:
                close(block)
        yield pa.RecordBatch.from_pylist(blocks, schema=_PLACE)

    ranges = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = captures.select(*_PLACE.names).repartitionByRange(ranges, "key", "file", "start")
    placed = dealt.sortWithinPartitions("key", "file", "start")
    return scratch.keep(
        placed.mapInArrow(write, "key string, file string, start bigint, size bigint"), "directory"
    )


class _Ranges:
    """Reads ranges of the files in a folder, keeping the last few files open."""

    def __init__(self, folder: str):
        self._system, self._base = file_system(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, file: str, start: int, size: int) -> bytes:
        if file not in self._open:
            if len(self._open) == 64:
                self._open.pop(next(iter(self._open))).close()
            self._open[file] = self._system.open_input_file(f"{self._base}/{file}")
        return self._open[file].read_at(size, start)


_FOUND = "key string, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _id_of(field: str) -> int | None:
    number = field[1 + len(_RECORD_ID) : -1]
    return int(number) if number else None


def look_up(wanted: DataFrame, directory: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the captures with each `key` of `wanted` in the index, and read their records.

    Keys are sorted in ranges first, so each task reads neighbouring blocks one
    after the other. Keys without a capture give no row. A digest is computed
    from the payload that was read; a revisit's comes from its record.
    """
    blocks = sorted(map(tuple, directory.collect()))  # at most MAX_BLOCKS, and one for each range
    firsts = [b[0] for b in blocks]
    index, archives = join_path(scratch.path, "index"), join_path(scratch.path, "archives")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines_of, records = _Ranges(index), _Ranges(archives)
        current, lines, keys = -1, [], []
        for batch in batches:
            found = []
            for key in batch[0].to_pylist():
                # Captures of one key may begin in the block before the first that starts with it.
                at = max(bisect_left(firsts, key) - 1, 0)
                while at < bisect_right(firsts, key):
                    if at != current:
                        text = gzip.decompress(lines_of.read(*blocks[at][1:])).decode()
                        lines = [x.rsplit(" ", 3) for x in text.split("\n")]
                        current, keys = at, [x[0] for x in lines]
                    for _, file, start, size in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                        fields, http, payload = read_record(records.read(file, int(start), int(size)))
                        revisit = fields["WARC-Type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        found.append({
                            "key": key, "page_id": _id_of(fields["WARC-Record-ID"]),
                            "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                            "payload_digest": digest if revisit else payload_digest(payload),
                            "record_type": fields["WARC-Type"],
                            "refers_to": _id_of(fields["WARC-Refers-To"]) if revisit else None,
                        })
                    at += 1
            yield pa.RecordBatch.from_pylist(found, schema=_FOUND_SCHEMA)

    ranges = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = wanted.select("key").distinct().repartitionByRange(ranges, "key").sortWithinPartitions("key")
    return keys.mapInArrow(find, _FOUND)


_FOUND_SCHEMA = pa.schema([
    (c.split()[0], pa.int64() if c.endswith("bigint") else pa.string()) for c in _FOUND.split(", ")
])


def archive_and_read_back(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive `pages`, index the captures, and read every page's record back through the index.

    One row per row of `pages`: page_id, payload_bytes, payload_digest,
    record_type and refers_to. A null html is an empty payload; a null url has
    an empty host in the index.
    """
    scratch = Scratch(pages.sparkSession, "archive")
    directory = write_index(write_archives(pages, scratch, min_revisit_bytes), scratch)
    wanted = pages.select(capture_key(pages["url"], pages["page_id"]).alias("key"))
    return look_up(wanted, directory, scratch).drop("key")
