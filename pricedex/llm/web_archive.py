"""Web archives in ZIP packages: WARC records that can be read one by one, without extraction.

A package is a ZIP file whose members are stored, not deflated: ``archive/data.warc.gz`` with one gzip member per
record, and ``indexes/index.cdxj`` with one line per record (its id, file name, offset and length). A reader looks
at the end of the file, follows the ZIP or ZIP64 central directory to every index, and fetches each record by its
byte range from the archive that its index line names. So it also reads packages of other writers, with several
archives and with the usual index lines (key, timestamp, JSON).

Pages with equal payloads are archived once: the one with the smallest id as ``response``, the others as ``revisit``
records that refer to it and carry no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import new_file_folder, open_folder, stage

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Compressed bytes of records per package, about.
PACKAGE_BYTES = 64 << 20

_ID = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(name: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed WARC record; with ``refers_to`` a revisit without its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_ID.format(quote(name or '', safe=''))}", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []
    head += [f"WARC-Refers-To: {_ID.format(quote(refers_to, safe=''))}", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers (by lower-case name), ``payload`` (None in a revisit) and ``payload_bytes`` of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    size = next((int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
    return headers | {"payload": None if headers["warc-type"] == "revisit" else payload, "payload_bytes": size}


class Package:
    """Read access to the members of a ZIP file, to stored ones by byte ranges."""

    def __init__(self, source: BinaryIO, size: int):
        self._source = source
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        length, start = struct.unpack_from("<II", tail, end + 12)
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        if locator >= 0 and locator == end - 20:
            end64 = self._read(struct.unpack_from("<Q", tail, locator + 8)[0], 56)
            length, start = struct.unpack_from("<QQ", end64, 40)
        self.members = dict(self._directory(self._read(start, length)))

    def _read(self, at: int, length: int) -> bytes:
        self._source.seek(at)
        return self._source.read(length)

    def _directory(self, data: bytes) -> Iterator[tuple[str, tuple[int, int, bool]]]:
        """Name -> (place of its local header, length in the file, whether it is deflated) of each member."""
        at = 0
        while data[at:at + 4] == b"PK\x01\x02":
            method, = struct.unpack_from("<H", data, at + 10)
            packed, length, name_n, extra_n, comment_n = struct.unpack_from("<IIHHH", data, at + 20)
            header, = struct.unpack_from("<I", data, at + 42)
            name = data[at + 46:at + 46 + name_n].decode()
            extra, i = data[at + 46 + name_n:at + 46 + name_n + extra_n], 0
            while i + 4 <= len(extra):
                kind, n = struct.unpack_from("<HH", extra, i)
                if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                    wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, i + 4))
                    length = next(wide) if length == 0xFFFFFFFF else length
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                i += 4 + n
            if method in (0, 8):
                yield name, (header, packed, method == 8)
            at += 46 + name_n + extra_n + comment_n

    def range(self, member: str, start: int = 0, length: int | None = None) -> bytes:
        """Bytes of a member."""
        header, size, deflated = self.members[member]
        name_n, extra_n = struct.unpack("<HH", self._read(header + 26, 4))
        at = header + 30 + name_n + extra_n
        if deflated:
            return zlib.decompress(self._read(at, size), -15)[start:None if length is None else start + length]
        return self._read(at + start, size - start if length is None else length)

    def records(self) -> Iterator[dict]:
        """All records in the order of the indexes."""
        for index in self.members:
            if not index.startswith("indexes/") or not index.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
                continue
            data = self.range(index)
            for line in (gzip.decompress(data) if index.endswith(".gz") else data).split(b"\n"):
                if not line.strip() or line.startswith(b"!"):
                    continue
                rest = line.partition(b" ")[2]
                entry = json.loads(rest if rest.startswith(b"{") else rest.partition(b" ")[2])
                name = entry.get("filename", DATA)
                found = self.range(name if name in self.members else f"archive/{name}", int(entry["offset"]), int(entry["length"]))
                yield parse_record(zlib.decompress(found, 31) if found.startswith(b"\x1f\x8b") else found)


def package(records: list[tuple[str | None, bytes]]) -> bytes:
    """A ZIP package of (record id, gzip-compressed record)."""
    lines, at = [], 0
    for name, data in records:
        lines.append(f"{quote(name or '-', safe='')} {json.dumps({'filename': DATA.removeprefix('archive/'), 'offset': at, 'length': len(data)})}\n")
        at += len(data)
    out = BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as zipped:
        zipped.writestr(zipfile.ZipInfo(DATA), b"".join(d for _, d in records))
        zipped.writestr(zipfile.ZipInfo(INDEX), "".join(lines))
    return out.getvalue()


def _writer(folder: str, date: str, package_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        held: list[tuple[str | None, bytes]] = []

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(package(held))
            return pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([len(held)], pa.int64())})

        size = 0
        for batch in batches:
            for name, url, html, first in zip(*(batch.column(c) for c in ("id", "url", "html", "first")), strict=True):
                payload = (html.as_py() or "").encode()
                squeeze = zlib.compressobj(1, wbits=31)
                data = squeeze.compress(record(name.as_py(), url.as_py(), payload, first.as_py(), date)) + squeeze.flush()
                held.append((name.as_py(), data))
                size += len(data)
                if size >= package_bytes:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()
    return run


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", package_bytes: int = PACKAGE_BYTES) -> tuple[str, DataFrame]:
    """Archive every page; returns the folder and the catalogue of its packages (``file``, ``records``).

    Null html is an empty payload and a null url leaves its header out. Among equal payloads, null ids come
    last. Rows that repeat the smallest id are responses too. ``date`` is the capture time of the records.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("same"))
    # Only revisits need to know another page, so no html is shuffled unless they are many.
    order = F.struct(F.col("id").isNull().alias("last"), "id")
    first = rows.groupBy("same").agg(F.min(order).alias("best")).select("same", F.col("best.id").alias("first"))
    again = stage(rows.select("id", "same").join(first, "same").where("not (id <=> first)").distinct(), "revisits").frame
    marked = rows.alias("r").join(again.alias("a"), F.expr("r.id <=> a.id and r.same = a.same"), "left").select(
        F.col("r.id").cast("string").alias("id"), "url", "html", F.col("first").cast("string").alias("first"))
    folder = new_file_folder(pages.sparkSession, "archives")
    return folder, stage(marked.mapInArrow(_writer(folder, date, package_bytes), "file string, records long"), "packages").frame


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def plain(header: str | None) -> str | None:
        return unquote(header[len("<urn:page:"):-1]) or None if header else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_file(f"{root}/{file}") as source:
                    rows: list[tuple] = []
                    for r in Package(source, source.size()).records():
                        rows.append((plain(r["warc-record-id"]), r.get("warc-target-uri"), r["warc-type"], r["payload_bytes"],
                                     r.get("warc-payload-digest", "").removeprefix("sha1:") or None, plain(r.get("warc-refers-to")), r["payload"]))
                        if len(rows) == 500:
                            yield _batch(rows)
                            rows = []
                    if rows:
                        yield _batch(rows)
    return run


_RECORD = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)], schema=_RECORD)


def read_archives(folder: str, catalogue: DataFrame) -> DataFrame:
    """One row per record: ``id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``refers_to`` and ``payload`` (null in revisits). Ids are strings."""
    n = max(1, min(catalogue.count(), 100_000))
    return catalogue.select("file").repartition(n).mapInArrow(
        _reader(folder), "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")
