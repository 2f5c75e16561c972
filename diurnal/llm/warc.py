"""Legacy ARC archives converted to WARC, and WARC files read back.

An ARC file opens with a block that names its version and the fields of the
header lines; each record is such a line and as many bytes as it declares. A
WARC record gets an identifier made from where the ARC record stood, its date in
ISO form, a type and a digest. Of records with equal payloads one stays whole,
the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path
from .storage import stored

#: Header fields by version, for files whose first block doesn't list them.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: [
        "URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
        "Archive-length",
    ],
}
#: Payloads of fewer bytes are always written in full.
LEAST_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
#: A declared length in bytes.
SIZE = re.compile(r"[0-9]{1,18}")
ARC_RECORD = (
    "archive string, position bigint, version int, url string, ip string, date string, mime string, head binary, payload binary, "
    "truncated boolean, unread bigint"
)
WARC_RECORD = (
    "record_id string, type string, url string, date string, refers_to string, digest string, head binary, payload binary, payload_bytes bigint"
)
#: Rows of a batch handed on at once.
ROWS = 256
#: Bytes that are read or uncompressed at once.
CHUNK = 1 << 20


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(*fields: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema(list(fields))


ARC_SCHEMA = _schema(
    ("archive", pa.string()), ("position", pa.int64()), ("version", pa.int32()), ("url", pa.string()), ("ip", pa.string()),
    ("date", pa.string()), ("mime", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("truncated", pa.bool_()), ("unread", pa.int64()),
)
WARC_SCHEMA = _schema(
    *[(c, pa.string()) for c in ("record_id", "type", "url", "date", "refers_to", "digest")],
    ("head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
)


def iso_date(stamp: str) -> str | None:
    """``yyyyMMddHHmmss``, or its first digits, as an ISO date and time in UTC."""
    if not re.fullmatch(r"[0-9]{4,14}", stamp):
        return None
    full = stamp + "00000101000000"[len(stamp) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _uncompressed(data: bytes) -> tuple[bytes, int]:
    """What can be read of a compressed file, and how many of its bytes can't."""
    unpack, parts = zlib.decompressobj(31), []
    for i in range(0, len(data), CHUNK):
        piece = data[i : i + CHUNK]
        end = i + len(piece)
        while piece:
            try:
                parts.append(unpack.decompress(piece))
            except zlib.error:
                return b"".join(parts), len(data) - end + len(piece)
            piece = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)
    return b"".join(parts), 0


def _header(line: str, names: list[str]) -> dict[str, str] | None:
    """The fields of a header line; nothing if it is none."""
    values = line.rsplit(" ", len(names) - 1)
    field = dict(zip(names, values, strict=False))
    if len(values) < len(names) or not SIZE.fullmatch(values[-1]) or not field.get("Archive-date", "0").isdecimal():
        return None
    return field


def arc_records(archive: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, plain or compressed, without its first block.

    A record that declares more bytes than are left is marked as truncated.
    Where a header should stand and doesn't, reading goes on at the next line
    that is one. The bytes passed over are a row of their own: ``unread`` says
    how many, url and payload are null.
    """
    damaged = 0
    if data[:2] == b"\x1f\x8b":
        data, damaged = _uncompressed(data)
    version, names, at, lost = 1, ARC_FIELDS[1], 0, None

    def unread(start: int, size: int) -> tuple:
        return archive, start, version, *[None] * 6, False, size

    while at < len(data):
        if lost is None and data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        end = end if end >= 0 else len(data)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc://")
        field = _header(line, ARC_FIELDS[1] if first else names)
        if field is None:
            lost = at if lost is None else lost
            at = end + 1
            continue
        if lost is not None:
            yield unread(lost, at - lost)
            lost = None
        size, begin = int(field["Archive-length"]), end + 1
        content = data[begin : begin + size]
        if first:
            lines = content.decode("utf-8", "replace").splitlines()
            number = lines[0].split(" ")[0] if lines else "1"
            version = int(number) if number.isdecimal() else 1
            listed = lines[1].split() if len(lines) > 1 else []
            names = listed if listed and listed[-1] == "Archive-length" else ARC_FIELDS.get(version, ARC_FIELDS[1])
        else:
            blank = BLANK_LINE.search(content) if content.startswith(b"HTTP/") else None
            head, payload = (content[: blank.end()], content[blank.end() :]) if blank else (None, content)
            found = (field.get("URL"), field.get("IP-address"), iso_date(field.get("Archive-date", "")), field.get("Content-type"))
            yield archive, at, version, *found, head, payload, len(content) < size, 0
        at = begin + size
    if lost is not None:
        yield unread(lost, len(data) - lost)
    if damaged:
        yield unread(len(data), damaged)


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files.

    ``files`` has ``path`` and ``content``, as Spark's ``binaryFile`` source
    gives them; a null or empty file has no records. Of each record: the file
    and its position there, the version, url, ip, date, mime, the HTTP ``head``
    (null if there is none), the ``payload`` and whether it is truncated. Bytes
    that belong to no record are rows with their number in ``unread``, which
    is 0 for records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, content = batch.column("path")[i].as_py(), batch.column("content")[i].as_py()
                yield from _batches(arc_records(path or "", content or b""), ARC_SCHEMA)

    return files.select("path", "content").mapInArrow(read, ARC_RECORD)


def record_id() -> Column:
    """An identifier made from an ARC record's file and position."""
    digest = F.md5(F.concat_ws("#", "archive", "position"))
    parts = [F.substr(digest, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def with_revisits(records: DataFrame, order: Column, least: int = LEAST_BYTES) -> DataFrame:
    """``records`` with ``record_id`` and ``refers_to``.

    Of equal payloads of at least ``least`` bytes the record that is last in
    ``order``, then by identifier, is kept whole; the others refer to it.
    """
    named = records.withColumn("record_id", record_id()).withColumn("digest", F.sha1("payload"))
    long = named.filter(F.octet_length("payload") >= least)
    groups = long.groupBy("digest").agg(F.max(F.struct(order.alias("order"), "record_id")).alias("kept"), F.count("*").alias("n"))
    groups = stored(groups.filter("n > 1").select(F.col("digest").alias("same"), F.col("kept.record_id").alias("whole")), "equal-payloads")
    found = named.join(groups, (F.col("digest") == F.col("same")) & (F.octet_length("payload") >= least), "left")
    return found.withColumn("refers_to", F.when(F.col("whole") != F.col("record_id"), F.col("whole"))).drop("same", "whole")


def _block(fields: dict[str, str | None], content: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + content + b"\r\n\r\n", 4, mtime=0)


def _http_head(head: bytes, size: int) -> bytes:
    """An HTTP head that states the payload's size."""
    lines = [x for x in head.strip().splitlines() if not x.lower().startswith(b"content-length:")]
    return b"\r\n".join([*lines, b"Content-Length: %d" % size]) + b"\r\n\r\n"


def _warc_record(row: dict) -> bytes:
    head, payload = row["head"], row["payload"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    whole = row["refers_to"] is None
    fields = {
        "WARC-Type": ("response" if head else "resource") if whole else "revisit", "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"] or "1970-01-01T00:00:00Z", "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": digest, "WARC-Refers-To": row["refers_to"], "WARC-Profile": None if whole else SAME_PAYLOAD,
        "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "Content-Type": "application/http; msgtype=response" if head or not whole else row["mime"],
    }
    if head or not whole:
        head = _http_head(head or b"HTTP/1.0 200 OK", len(payload))
    return _block(fields, (head or b"") + (payload if whole else b""))


def write_warc(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the records that ``with_revisits`` gives, one file per partition,
    each record compressed on its own. ``folder`` must be reachable from every
    executor and defaults to a new one in the shared work folder. Returns path
    and number of records of each file; only these belong to the run."""
    folder = folder or fresh_path(records.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0])
        with system.open_output_stream(name, compression=None) as out:
            out.write(_block({"WARC-Type": "warcinfo", "WARC-Record-ID": uuid.uuid4().urn, "Content-Type": "application/warc-fields"}, b"software: diurnal\r\n"))
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(_warc_record(batch.slice(i, 1).to_pylist()[0]))
                n += batch.num_rows
        if n:
            yield pa.record_batch({"path": [path], "records": [n]})

    columns = ["record_id", "refers_to", "url", "ip", "date", "mime", "head", "payload", "truncated"]
    return stored(records.select(*columns).mapInArrow(write, "path string, records bigint"), "warc-list")


def _members(file: pa.NativeFile) -> Iterator[bytes]:
    """The compressed members of a file, one after another."""
    unpack, parts = zlib.decompressobj(31), []
    while data := file.read(CHUNK):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []


def _warc_row(data: bytes) -> tuple | None:
    lines, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "warcinfo":
        return None
    head, payload = None, rest[: int(fields["Content-Length"])]
    if fields["Content-Type"].startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
    size = len(payload)
    if fields["WARC-Type"] == "revisit":
        payload, size = None, int(re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", head)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    names = ("WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Date", "WARC-Refers-To")
    return *map(fields.get, names), digest, head, payload, size


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC files whose ``path`` is listed: identifier, type,
    url, date, the identifier a revisit refers to, digest in hexadecimal, HTTP
    head, payload (null for a revisit) and the full payload's size in bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, compression=None) as file:
                    yield from _batches(filter(None, map(_warc_row, _members(file))), WARC_SCHEMA)

    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, WARC_RECORD)


def convert(arc_files: DataFrame, order: Column | None = None, least: int = LEAST_BYTES, folder: str | None = None) -> DataFrame:
    """Convert ARC files to WARC files and list those. ``order`` is made of the
    columns of ``read_arc`` and says which of equal payloads stays whole; by
    default the latest. Bytes that belong to no record are left out; ``read_arc``
    lists them."""
    records = read_arc(arc_files).filter("unread = 0").drop("unread")
    return write_warc(with_revisits(records, F.col("date") if order is None else order, least), folder)
