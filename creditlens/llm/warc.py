"""Legacy ARC archives converted to WARC, and WARC archives read back.

Archives are read and written by Spark, so they may lie in any store it reaches.  One
archive is one task's input, as records can only be told apart from its start on; writers
keep archives to some hundred megabytes for that reason.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from calendar import monthrange
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.storage import stored

# Payloads below this many bytes are written again rather than referred to.
LEAST_REVISIT_BYTES = 100
# How a gzip member starts, and how many bytes are unpacked at a time.
GZIP_START, SLICE = b"\x1f\x8b\x08", 1 << 14
# The fields of a record line, by version, where the archive's own definition line is missing.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
RECORD = "archive string, offset long, record_id string, kind string, url string, ip string, date string, media_type string, http map<string,string>, head binary, payload binary, payload_bytes long, payload_digest string"


def unzipped(data: bytes) -> bytes:
    """The content of a gzip file of any number of members; other data unchanged.

    A damaged member gives what can be read of it, and reading goes on at the next one.
    """
    if data[:2] != GZIP_START[:2]:
        return data
    out, at = [], 0
    while at >= 0:
        member = zlib.decompressobj(31)
        place = at
        try:
            # Slices keep what a member leaves unread short, however many members follow.
            while not member.eof and place < len(data):
                piece = data[place : place + SLICE]
                out.append(member.decompress(piece))
                place += len(piece)
            at = data.find(GZIP_START, place - len(member.unused_data))
        except zlib.error:
            at = data.find(GZIP_START, at + 1)
    return b"".join(out)


def http_parts(content: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Head, header fields by lower-case name, and body of an HTTP response; other content is all body."""
    if not content.startswith(b"HTTP/"):
        return b"", {}, content
    end = re.search(rb"\r?\n\r?\n", content)
    head = content[: end.end()] if end else content
    fields = {}
    for line in head.decode("latin-1").splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return head, fields, content[len(head) :]


def iso_date(stamp: str) -> str:
    """An ARC date of 4 to 14 digits as WARC writes it; what is missing or impossible is set to its least."""
    digits = re.match(r"[0-9]*", stamp)[0][:14]
    year, month, day, hour, minute, second = (int(digits[a:b] or 0) for a, b in ((0, 4), (4, 6), (6, 8), (8, 10), (10, 12), (12, 14)))
    fit = lambda value, low, high: value if low <= value <= high else low
    year, month = fit(year, 1, 9999), fit(month, 1, 12)
    return f"{year:04}-{month:02}-{fit(day, 1, monthrange(year, month)[1]):02}T{fit(hour, 0, 23):02}:{fit(minute, 0, 59):02}:{fit(second, 0, 59):02}Z"


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and content of each record, by declared length.

    The first record describes the archive: its version and the fields of every later
    record line.  A line that doesn't fit them is skipped.  Content that ends before its
    declared length is returned as far as it goes.
    """
    fields, at = ARC_FIELDS["1"], 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        values = data[at:end].decode("utf-8", "replace").strip("\r").split(" ")
        first = values[0].startswith("filedesc://")
        names = ARC_FIELDS["2" if len(values) == 10 else "1"] if first else fields
        if len(values) != len(names) or not values[-1].isdecimal():
            at = end + 1
            continue
        content = data[end + 1 : end + 1 + int(values[-1])]
        if first:
            lines = content.decode("utf-8", "replace").splitlines()
            version = lines[0].split(" ")[0] if lines else "1"
            defined = lines[1].split(" ") if len(lines) > 1 else []
            fields = defined if defined[:1] == ["URL"] else ARC_FIELDS.get(version, ARC_FIELDS["1"])
        yield at, dict(zip(names, values, strict=True)), content
        at = end + 1 + int(values[-1]) + 1


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC archives at ``path``, with what a WARC record needs.

    Identifiers follow from the archive's name and the record's place, so a second
    conversion gives the same ones.  HTTP responses are of kind response, the archive's own
    description is of kind warcinfo and anything else is a resource.
    """
    schema = arrow_schema(RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name, rows = name.rsplit("/", 1)[-1], []
                for offset, fields, content in arc_records(unzipped(data)):
                    head, http, payload = http_parts(content)
                    url = fields["URL"]
                    rows.append({
                        "archive": name, "offset": offset, "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}",
                        "kind": "warcinfo" if url.startswith("filedesc://") else "response" if head else "resource",
                        "url": url, "ip": fields.get("IP-address"), "date": iso_date(fields.get("Archive-date", "")), "media_type": fields.get("Content-type"),
                        "http": list(http.items()), "head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
                    })
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow types of a row description with strings, numbers, bytes and maps."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "map<string,string>": pa.map_(pa.string(), pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def warc_record(row: dict) -> bytes:
    """One WARC record, without its last line feed, which Spark's writer adds."""
    content = row["head"] + (b"" if row["refers_to"] else row["payload"])
    kind = "revisit" if row["refers_to"] else row["kind"]
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {row['date']}",
        f"Content-Type: {'application/http; msgtype=response' if row['head'] else row['media_type'] or 'application/octet-stream'}",
        f"Content-Length: {len(content)}", f"WARC-Block-Digest: sha256:{hashlib.sha256(content).hexdigest()}",
    ]
    if kind != "warcinfo":
        lines += [f"WARC-Target-URI: {row['url']}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
        lines += [f"WARC-IP-Address: {row['ip']}"] * bool(row["ip"] and row["ip"] != "0.0.0.0")
    if row["refers_to"]:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode() + content + b"\r\n\r"


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_revisit: int = LEAST_REVISIT_BYTES) -> None:
    """Convert ARC archives to gzipped WARC archives in a new folder.

    Of responses with equal payloads of at least ``least_revisit`` bytes, the first in
    ``order`` (by default date, then place) keeps its payload and the others refer to it.
    """
    records = read_arc(spark, arc_path)
    order = F.struct("date", "archive", "offset") if order is None else order
    brief = stored(
        spark,
        records.where((F.col("kind") == "response") & (F.col("payload_bytes") >= least_revisit))
        .select("payload_digest", "record_id", F.struct(order.alias("o"), F.col("record_id").alias("id")).alias("place")),
        "arc_payloads",
    )
    firsts = brief.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only repeated payloads are in this table; it is written so that Spark knows its size when it plans the next join.
    revisits = stored(spark, brief.join(firsts, "payload_digest").select("record_id", F.col("first.id").alias("refers_to")).where("record_id != refers_to"), "arc_revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(r) for r in batch.to_pylist()], pa.binary())], names=["record"])

    records.join(revisits, "record_id", "left").mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.text(warc_path, compression="gzip")


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name, and content, of each WARC record by declared length."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields.get("content-length", 0))
        yield fields, data[end + 4 : end + 4 + length]
        at = end + 4 + length


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``(record_id, kind, refers_to, url, date, http, payload, payload_bytes, payload_digest, intact)``.

    ``intact`` says whether the content has its declared digests.  A revisit has no payload
    of its own; its digest is that of the payload it refers to.
    """
    ddl = "record_id string, kind string, refers_to string, url string, date string, http map<string,string>, payload binary, payload_bytes long, payload_digest string, intact long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                rows = []
                for fields, content in warc_records(unzipped(data)):
                    _, http, payload = http_parts(content)
                    kind, digest = fields.get("warc-type"), hashlib.sha256(payload).hexdigest()
                    declared = fields.get("warc-payload-digest", f"sha256:{digest}").removeprefix("sha256:")
                    block = fields.get("warc-block-digest", "").removeprefix("sha256:")
                    intact = (kind == "revisit" or digest == declared) and block in ("", hashlib.sha256(content).hexdigest())
                    rows.append({
                        "record_id": fields.get("warc-record-id", "").strip("<>"), "kind": kind, "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                        "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "http": list(http.items()), "payload": payload,
                        "payload_bytes": len(payload), "payload_digest": declared if kind == "revisit" else digest, "intact": int(intact),
                    })
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, ddl).withColumn("intact", F.col("intact") == 1)
