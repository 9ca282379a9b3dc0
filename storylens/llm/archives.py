"""Web archives packaged as ZIP files: writing, and reading by byte ranges.

A package holds gzipped WARC records in one stored member and an index of their
offsets in another. The reader takes the ZIP directory from the end of the file
(with its 64-bit form), finds both members and reads single records in place.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm.storage import stored
from storylens.session import scratch_path

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 100
#: A package is closed once it holds this many compressed bytes.
PACKAGE_BYTES = 256 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``first_id``'s if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first_id is None else b"")
    head = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first_id is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields (names in lower case) and payload of one record."""
    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if urlsplit(path).scheme else (fs.LocalFileSystem(), path)


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Data offset and length of every stored member of an open ZIP file."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        count, length, at = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(at)
    directory, members, place = file.read(length), {}, 0
    for _ in range(count):
        entry = struct.unpack("<4s6H3I5H2I", directory[place : place + 46])
        method, packed, plain, name_size, extra_size, note_size, local = (
            entry[4], entry[8], entry[9], entry[10], entry[11], entry[12], entry[16]
        )
        name = directory[place + 46 : place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                plain, packed, local = (next(wide) if value == 0xFFFFFFFF else value for value in (plain, packed, local))
            extra = extra[4 + width :]
        if method == 0:
            file.seek(local)
            header = file.read(30)
            members[name] = local + 30 + sum(struct.unpack("<HH", header[26:30])), packed
        place += 46 + name_size + extra_size + note_size
    return members


def read_package(path: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Parsed records of a package, each read by its range in the index."""
    system, place = _location(path)
    with system.open_input_file(place) as file:
        members = zip_members(file)
        index_at, index_size = members[INDEX]
        file.seek(index_at)
        for line in file.read(index_size).splitlines():
            entry = json.loads(line)
            file.seek(members[RECORDS][0] + entry["offset"])
            yield parse_record(gzip.decompress(file.read(entry["length"])))


def _package_writer(folder: str, date: str):
    def rows(batches):
        for batch in batches:
            yield from zip(*(batch[name] for name in ("page_id", "url", "payload", "digest", "first_id")), strict=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = rows(batches)
        row = next(waiting, None)
        system, place = _location(folder)
        system.create_dir(place, recursive=True)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            entries, offset = [], 0
            with system.open_output_stream(f"{place}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(RECORDS, "w", force_zip64=True) as data:
                    while row is not None and offset < PACKAGE_BYTES:
                        ids = [None if pd.isna(value) else int(value) for value in (row[0], row[4])]
                        record = gzip.compress(warc_record(ids[0], row[1], row[2], row[3], ids[1], date), 6, mtime=0)
                        data.write(record)
                        entries.append(json.dumps({"offset": offset, "length": len(record)}))
                        offset += len(record)
                        row = next(waiting, None)
                package.writestr(INDEX, "\n".join(entries))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(entries)]})

    return write


def write_packages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per row of ``pages`` into packages under ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html`` (NULL: empty). Of equal payloads of
    at least ``REVISIT_BYTES``, rows with the smallest id are stored and the others
    refer to it. Returns ``path`` and ``records`` of each package. Names are new for
    every attempt of a task, so only packages listed in the result count.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        hashed.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("smallest"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    rows = hashed.join(firsts, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("smallest")), F.col("smallest")).alias("first_id"),
    )
    return stored(rows.mapInPandas(_package_writer(folder, date), "path string, records long"), "packages")


def _page_number(urn: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(digits[1]) if digits else None


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        for path in batch["path"]:
            rows = []
            for warc, http, payload in read_package(path):
                digest, size = warc["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"])
                if warc["warc-type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                    raise ValueError(f"damaged record {warc['warc-record-id']} in {path}")
                rows.append((
                    _page_number(warc["warc-record-id"]), size, digest, warc["warc-type"],
                    _page_number(warc.get("warc-refers-to")),
                ))
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def describe_records(packages: DataFrame) -> DataFrame:
    """One row per record of the packages in column ``path``, with payloads verified."""
    return packages.select("path").repartition(max(1, packages.count())).mapInPandas(
        _describe, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages of the folder and describe the records read back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return describe_records(write_packages(pages, scratch_path(spark, "archives")))
