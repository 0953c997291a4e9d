"""Web archives packed in ZIP files, written, and read in place.

A package is a ZIP file that holds WARC files (``.warc`` or ``.warc.gz``) as *stored*
members, and indexes that give the offset and length of every record, as lines of JSON
(``.cdxj``) or of fields (``.cdx``).  The reader parses the end record, the central directory
and their ZIP64 forms, locates the members' data, and then reads ranges of records
straight from the package.  Nothing is extracted, and one large package is read by many
tasks.  An archive that no index mentions is read from its start to its end by one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import stage, unused_name
from cellscope.plans.joins import broadcast_if_small

ARCHIVES, INDEXES = (".warc", ".warc.gz"), (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Archive bytes that one task reads at a time, and about how many one written package holds.
RANGE_BYTES, PACKAGE_BYTES = 4 << 20, 32 << 20
DIGEST_ROW_BYTES = 64
RANGE_FIELDS = "package string, member string, data long, first long, end long, problem string"
RECORD_FIELDS = ("package string, member string, range_start long, record_no long, headers map<string,string>, "
                 "block binary, problem string")


@dataclass(frozen=True)
class Member:
    """A file within a package: where its entry starts, its sizes and how it is packed (0: stored)."""

    name: str
    header: int
    packed: int
    size: int
    method: int
    encrypted: bool


def open_package(path: str) -> pa.NativeFile:
    """Open a local path or any URI that pyarrow knows for reading at random places."""
    system, inner = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    return system.open_input_file(inner)


def read_at(file: pa.NativeFile, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def list_members(file: pa.NativeFile) -> list[Member]:
    """The central directory, in its order.  Raises ValueError when there is none."""
    total = file.size()
    tail_start = max(0, total - 65_557)
    tail = read_at(file, tail_start, total - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0 or len(tail) < end + 22:
        raise ValueError("not a ZIP file")
    entries, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (size, start):
        locator = tail_start + end - 20
        signature, _, record, _ = struct.unpack("<4sIQI", read_at(file, locator, 20))
        if signature != b"PK\x06\x07":
            raise ValueError("ZIP64 locator missing")
        entries, size, start = struct.unpack_from("<QQQ", read_at(file, record, 56), 32)
    directory, at, members = read_at(file, start, size), 0, []
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size]
        extra, x = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while x + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, x)
            if kind == 1:  # 64-bit values stand in this order, each only where the 32-bit one is full
                values = iter(struct.unpack_from(f"<{length // 8}Q", extra, x + 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            x += 4 + length
        members.append(Member(name.decode("utf-8" if flags & 0x800 else "cp437"), header, packed, full, method,
                              bool(flags & 1)))
        at += 46 + name_size + extra_size + comment_size
    return members


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Where a member's bytes begin; its local header may differ in length from the directory's."""
    name_size, extra_size = struct.unpack("<HH", read_at(file, member.header + 26, 4))
    return member.header + 30 + name_size + extra_size


def index_entries(file: pa.NativeFile, index: Member) -> Iterator[tuple[str, int, int]]:
    """``(archive, offset, length)`` of every record that an index lists."""
    data = read_at(file, data_start(file, index), index.packed)
    data = zlib.decompress(data, -zlib.MAX_WBITS) if index.method == zipfile.ZIP_DEFLATED else data
    data = gzip.decompress(data) if index.name.endswith(".gz") else data
    for line in data.decode("utf-8", "replace").splitlines():
        if "{" in line:
            entry = json.loads(line[line.index("{"):])
            yield entry["filename"].split("/")[-1], int(entry["offset"]), int(entry["length"])
        elif len(fields := line.split()) >= 11 and fields[-2].isdigit() and fields[-3].isdigit():
            yield fields[-1].split("/")[-1], int(fields[-2]), int(fields[-3])


def record_ranges(path: str) -> list[dict]:
    """Runs of about ``RANGE_BYTES`` of whole records in every stored archive of a package."""
    with open_package(path) as file:
        members, records, ranges = list_members(file), {}, []
        for index in members:
            if index.name.endswith(INDEXES):
                for name, offset, length in index_entries(file, index):
                    records.setdefault(name, set()).add((offset, offset + length))
        for archive in members:
            if not archive.name.endswith(ARCHIVES):
                continue
            place = {"package": path, "member": archive.name}
            if archive.method or archive.encrypted:
                ranges.append(place | {"problem": "compressed or encrypted member"})
                continue
            place["data"] = data_start(file, archive)
            first = end = None
            for start, stop in sorted(records.get(archive.name.split("/")[-1], {(0, archive.size)})):
                if first is not None and (stop - first > RANGE_BYTES or start != end):
                    ranges.append(place | {"first": first, "end": end})
                    first = None
                first, end = (start if first is None else first), stop
            ranges.append(place | {"first": first, "end": end})
        return ranges


class Range(io.RawIOBase):
    """Part of a file as a stream of its own."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.at, self.end = file, start, end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = read_at(self.file, self.at, min(len(buffer), self.end - self.at))
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes | None, str | None]]:
    """``(headers, block, problem)`` of consecutive WARC records.  A damaged record is the last."""
    headers: dict[str, str] = {}
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := stream.readline()).strip():
                key, _, value = line.decode("utf-8", "replace").partition(":")
                headers[key.strip()] = value.strip()
            size = int(headers["Content-Length"])
            block = stream.read(size)
            if len(block) < size:
                raise EOFError
            yield headers, block, digest_problem(headers, block)
    except (KeyError, ValueError, EOFError, OSError, zlib.error) as error:
        yield headers, None, f"damaged record: {type(error).__name__}"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_problem(headers: dict[str, str], block: bytes) -> str | None:
    """What is wrong with a response whose payload does not have the digest stated for it."""
    kind, _, stated = headers.get("WARC-Payload-Digest", "").partition(":")
    if kind != "sha1" or headers.get("WARC-Type") != "response" or b"ransfer-" in block[:block.find(b"\r\n\r\n")]:
        return None
    return None if sha1_base32(block[block.find(b"\r\n\r\n") + 4:]) == stated else "payload digest differs"


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages named in the column ``package``.

    Records are numbered within the range that was read at once.  ``problem`` says what is
    wrong with a record, or with a whole archive that can't be read in place; such a row
    may have no block.  A null path gives no rows, a file that is no ZIP fails the job, and
    a package named twice is read twice.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in map(
            str.split, RANGE_FIELDS.split(","))])
        for batch in batches:
            for path in batch.column("package").to_pylist():
                yield pa.RecordBatch.from_pylist(record_ranges(path) if path else [], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: dict, found: list) -> pa.RecordBatch:
            numbers, headers, blocks, problems = map(list, zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([part["package"]] * len(found)), pa.array([part["member"]] * len(found)),
                 pa.array([part["first"]] * len(found), pa.int64()), pa.array(numbers, pa.int64()),
                 pa.array([list(h.items()) for h in headers], pa.map_(pa.string(), pa.string())),
                 pa.array(blocks, pa.binary()), pa.array(problems, pa.string())],
                names=["package", "member", "range_start", "record_no", "headers", "block", "problem"])

        for batch in batches:
            for part in batch.to_pylist():
                if part["problem"]:
                    yield rows(part, [(0, {}, None, part["problem"])])
                    continue
                with open_package(part["package"]) as file:
                    stream = io.BufferedReader(Range(file, part["data"] + part["first"], part["data"] + part["end"]), 1 << 20)
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if part["member"].endswith(".gz") else stream
                    found, size = [], 0
                    for number, record in enumerate(parse_records(stream)):
                        found.append((number, *record))
                        size += len(record[1] or b"")
                        if size > RANGE_BYTES:
                            yield rows(part, found)
                            found, size = [], 0
                    if found:
                        yield rows(part, found)

    ranges = packages.select("package").mapInArrow(locate, RANGE_FIELDS)
    tasks = max(2, packages.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, F.xxhash64("package", "member", "first")).mapInArrow(read, RECORD_FIELDS)


def mark_repeats(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """``pages`` with ``refers_to``: of pages with equal payloads, the greatest key, for all but that page.

    Only digests are grouped.  Pages stay where they are unless there are too many
    repeated payloads to broadcast their digests.
    """
    code, kept = unused_name(pages, "digest"), unused_name(pages, "kept")
    digest = F.sha1(F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8"))
    repeated = pages.select(F.col(key).alias(kept), digest.alias(code)).groupBy(code).agg(
        F.max(kept).alias(kept), F.count("*").alias("rows")).where("rows > 1").select(code, kept)
    repeated = stage(repeated, "repeated-payloads")
    return pages.withColumn(code, digest).join(
        broadcast_if_small(repeated, row_bytes=DIGEST_ROW_BYTES), code, "left").select(
            *pages.columns, F.when(F.col(key) < F.col(kept), F.col(kept)).alias("refers_to"))


def page_record(row: dict) -> bytes:
    """A page as a WARC record: a response with its payload, or a revisit of the page it refers to."""
    payload, original = (row["html"] or "").encode("utf-8", "surrogatepass"), row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
            f"WARC-Target-URI: {' '.join((row['url'] or '').split())}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}"]
    head += [f"WARC-Refers-To: <urn:page:{original}>"] if original is not None else []
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """One record per page, in packages with an index each under ``folder``; returns their paths as ``package``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to``.  A task that is run again writes
    new files; only those of the run that counts are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        system.create_dir(inner, recursive=True)

        def package(records: list[bytes], urls: list[str]) -> pa.RecordBatch:
            lines, offset = [], 0
            for record, url in zip(records, urls, strict=True):
                entry = {"url": url, "filename": "pages.warc.gz", "offset": str(offset), "length": str(len(record))}
                lines.append(f"{url or '-'} - {json.dumps(entry)}\n")
                offset += len(record)
            held, name = io.BytesIO(), f"pages-{uuid.uuid4().hex}.zip"
            with zipfile.ZipFile(held, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr("archive/pages.warc.gz", b"".join(records))
                archive.writestr("indexes/index.cdxj", "".join(lines), zipfile.ZIP_DEFLATED)
            with system.open_output_stream(f"{inner}/{name}") as out:
                out.write(held.getbuffer())
            return pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"]})

        records, urls, size = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                records.append(gzip.compress(page_record(row), 1))
                urls.append(" ".join((row["url"] or "").split()).replace("{", "%7B"))
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield package(records, urls)
                    records, urls, size = [], [], 0
        if records:
            yield package(records, urls)

    return stage(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "package string"), "packages")


def archived_pages(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the records of ``write_packages``."""
    http = F.substring_index(F.decode(F.substring("block", 1, 1000), "ISO-8859-1"), "\r\n\r\n", 1)

    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], r"urn:page:(-?\d*)", 1).try_cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.regexp_extract(http, r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
