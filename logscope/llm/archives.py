"""Convert legacy ARC web archives to WARC, and read both.

An ARC file starts with a version block whose last line names the fields of all
header lines that follow. Each record is such a line, then as many bytes as it
declares. The converter gives every record what WARC asks for: an identifier, a
timestamp, a type and digests. Of captures with equal payloads the earliest
stays whole, and the others become revisits that refer to it. Every WARC record
is a gzip member of its own, so that readers can start at any of them.

An archive file is parsed by one task, so files should have the usual size of
up to a few hundred megabytes.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.frames import stored

ARC_RECORD = (
    "archive string, offset long, url string, ip string, archive_date string, content_type string, "
    "http_head binary, payload binary, truncated boolean, kind string"
)
WARC_RECORD = (
    "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
    "http_head binary, payload binary"
)
END = b"\r\n\r\n"
#: Payloads below this size are kept in full even if they repeat.
LEAST_REVISIT = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(content: bytes) -> io.BufferedReader:
    file = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the blank line that ends them, and payload."""
    head, end, payload = block.partition(END) if block.startswith(b"HTTP/") else (b"", b"", block)
    return head + end, payload


def _arc_header(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """The fields of a header line; None if it isn't one."""
    # A URL may hold spaces; the other fields don't.
    found = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
    numbers = [found.get(name, "") for name in ("archive-date", "archive-length")]
    return found if all(number.isascii() and number.isdigit() for number in numbers) else None


def _arc_records(name: str, content: bytes) -> Iterator[tuple]:
    file, offset, first, skipped = _opened(content), 0, True, []
    fields = ["url", "ip-address", "archive-date", "content-type", "archive-length"]

    def malformed() -> Iterator[tuple]:
        if skipped:
            text = b"".join(skipped)
            yield name, offset - len(text), None, None, None, None, b"", text, False, "malformed"
            skipped.clear()

    while line := file.readline():
        if skipped or line.strip():
            found = _arc_header(line, fields)
            if found is None:
                skipped.append(line)
            else:
                yield from malformed()
                size = int(found["archive-length"])
                block = file.read(size)
                kind, (head, payload) = "capture", _split_http(block)
                if first and found["url"].startswith("filedesc:"):
                    kind, head, payload = "version", b"", block
                    fields = block.decode("utf-8", "replace").rstrip("\n").split("\n")[-1].lower().split(" ")
                yield (
                    name, offset, found["url"], found["ip-address"], found["archive-date"], found["content-type"],
                    head, payload, len(block) < size, kind,
                )
                offset += size
            first = False
        offset += len(line)
    yield from malformed()


def _warc_records(name: str, content: bytes) -> Iterator[tuple]:
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.lower()] = value.strip()
        head, payload = _split_http(file.read(int(headers["content-length"])))
        yield (
            headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), headers["warc-date"],
            headers.get("warc-refers-to"), headers.get("warc-payload-digest"), head, payload,
        )


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    names = [field.split(" ")[0] for field in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[field.split(" ")[1]] for field in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in parse(name.as_py().rpartition("/")[2], content.as_py()):
                    rows.append(row)
                    size += sum(len(value) for value in row if isinstance(value, bytes))
                    if size > 1 << 23:
                        yield _batch(rows, names, types)
                        rows, size = [], 0
                yield _batch(rows, names, types)

    return files.select("path", "content").mapInArrow(records, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names=names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files (plain or gzip) under ``path``.

    ``kind`` is ``version`` for the block that starts a file, else ``capture``.
    A record that its file cuts short comes as far as it goes, ``truncated``.
    Where a header line should be and isn't one, everything up to the next
    header line is one ``malformed`` row with these bytes as its payload.
    """
    return _read(spark, path, _arc_records, ARC_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files (plain or gzip) under ``path``."""
    return _read(spark, path, _warc_records, WARC_RECORD)


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def to_warc(records: DataFrame, first_by: Column | None = None) -> DataFrame:
    """``records`` of ARC files as WARC records: one column, ``record``.

    Equal payloads of at least ``LEAST_REVISIT`` bytes are kept once, in the
    earliest capture (then by archive and offset). ``first_by``, an expression
    over ``records``, puts them in another order. Malformed rows are left out; find
    them with :func:`read_arc`. A version block becomes a
    ``warcinfo`` record, a capture without HTTP headers a ``resource``. An
    empty payload is stored like any other.
    """
    name = F.md5(F.concat_ws(" ", "archive", "offset", "url", "archive_date"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    date = F.regexp_replace("archive_date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    captures = records.where("kind != 'malformed'").select(
        "*",
        (F.lit(0) if first_by is None else first_by).alias("first_by"),
        F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
        date.alias("date"),
        F.sha2("payload", 256).alias("digest"),
    )
    whole = F.col("kind") == "version"
    shared = captures.where(~whole & (F.octet_length("payload") >= LEAST_REVISIT)).groupBy("digest")
    first = shared.agg(
        F.count("*").alias("captures"), F.min(F.struct("first_by", "date", "archive", "offset", "record_id", "url")).alias("first")
    )
    repeated = stored(first.where("captures > 1").select("digest", "first"), "repeated-payloads")
    captures = captures.join(repeated, "digest", "left").withColumn(
        "revisit", ~whole & F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    )
    http = F.octet_length("http_head") > 0
    kind = F.when(whole, "warcinfo").when(F.col("revisit"), "revisit").when(http, "response").otherwise("resource")
    block = F.concat("http_head", F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")))
    content = F.when(whole, "text/plain").when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))
    revisited = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": F.col("first.record_id"),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": F.col("first.date"),
    }
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.when(~whole, F.col("url"))),
        _header("WARC-IP-Address", F.when(~whole, F.col("ip"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        _header("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        *[_header(key, F.when(F.col("revisit"), value)) for key, value in revisited.items()],
        _header("Content-Type", content),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return captures.select(F.concat(head.cast("binary"), block, F.lit(END)).alias("record"))


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is 0.

    A member ends with its size, whose highest byte is 0 below 16 MiB. A larger
    record gets an empty member after it, which ends with 0 too.
    """
    for batch in batches:
        members, size = [], 0
        for record in batch.column(0):
            member = gzip.compress(record.as_py(), 6, mtime=0)
            members.append((member if not member[-1] else member + gzip.compress(b"", mtime=0))[:-1])
            size += len(member)
            if size > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])
                members, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` of :func:`to_warc` as WARC files with a gzip member for each."""
    members = records.mapInArrow(_gzip_members, "member binary")
    # The text writer puts the missing 0 between and after the members.
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, first_by: Column | None = None) -> DataFrame:
    """Convert the ARC files under ``arc_path`` and return the WARC records written."""
    write_warc(to_warc(read_arc(spark, arc_path), first_by), warc_path)
    return read_warc(spark, warc_path)


def capture_report(records: DataFrame, key: Column) -> DataFrame:
    """One row per capture of WARC ``records``: what it holds and refers to.

    ``key`` names a capture, say by a field of its HTTP headers. Columns:
    ``key, payload_bytes, payload_digest, record_type, refers_to``; size and
    digest are those of the full payload, for revisits too.
    """
    captures = records.where("record_type != 'warcinfo'").select(
        key.alias("key"), "record_id", "record_type", F.col("refers_to").alias("first_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
    )
    firsts = captures.select(
        F.col("record_id").alias("first_id"), F.col("key").alias("refers_to"), F.col("payload_bytes").alias("first_bytes")
    )
    full_size = F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes")
    revisits = captures.where("record_type = 'revisit'").join(firsts, "first_id", "left")
    others = captures.where("record_type != 'revisit'").withColumns(
        {"refers_to": F.lit(None).cast(firsts.schema["refers_to"].dataType), "first_bytes": F.lit(None).cast("long")}
    )
    return revisits.unionByName(others).select("key", full_size, "payload_digest", "record_type", "refers_to")
