"""Web archives: writing, normalising and reading WARC files.

Crawlers often deliver an archive as one gzip stream, which can only be read
from its start. The normaliser inflates each such file once, piece by piece,
and writes every record as a gzip member of its own, with an index file beside
it that lists where each record begins. Single records can then be read
directly, and large archives by many tasks.

Files are opened through Arrow's file systems, so folders can be local paths
or the addresses of a shared store. A task writes under a fresh name and
returns it; files of failed attempts are never referred to.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.tables import stored
from skillscope.sources.versioned import job_dir

INDEX_COLUMNS = "archive string, position long, size long, record_type string, record_id string"
_CHUNK = 1 << 20


def _open(path: str, mode: str):
    store, inner = fs.FileSystem.from_uri(path)
    if mode == "r":
        return store.open_input_file(inner)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for a page whose payload equals that of a page with a
    larger id, the largest such id; null for all others and for payloads of
    fewer than ``least_bytes`` bytes. Expects ``id`` and ``payload``."""
    digests = pages.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")).where(F.col("bytes") >= least_bytes)
    originals = stored(digests.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "originals")
    joined = pages.withColumn("digest", F.sha1("payload")).join(originals, "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("original") != F.col("id"), F.col("original"))).drop("digest", "original")


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record. A revisit has the HTTP headers of its payload but
    not the payload itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if target:
        headers.append(f"WARC-Target-URI: {target}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (``id, url, payload, refers_to``) as WARC files, one gzip
    stream per partition, and return their ``archive`` paths."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        pack, out = zlib.compressobj(6, zlib.DEFLATED, 31), None
        for batch in batches:
            for page, url, payload, refers_to in zip(batch["id"], batch["url"], batch["payload"], batch["refers_to"], strict=True):
                out = out or _open(path, "w")
                ids = [None if pd.isna(x) else int(x) for x in (page, refers_to)]
                out.write(pack.compress(warc_record(ids[0], url, bytes(payload), ids[1], date)))
        if out:
            out.write(pack.flush())
            out.close()
            yield pd.DataFrame({"archive": [path]})

    return stored(pages.select("id", "url", "payload", "refers_to").mapInPandas(write, "archive string"), "archives")


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of one or several members, in pieces."""
    with _open(path, "r") as file:
        stream = zlib.decompressobj(31)
        while data := file.read(_CHUNK):
            while data:
                yield stream.decompress(data, _CHUNK)
                while stream.unconsumed_tail:
                    yield stream.decompress(stream.unconsumed_tail, _CHUNK)
                data = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(31)


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a whole record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    return headers, rest[: int(headers["content-length"])]


def whole_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of WARC content into its records. Raises ValueError if the
    stream ends inside one."""
    buffer, need = bytearray(), 0
    for piece in pieces:
        buffer += piece
        while True:
            if not need:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", buffer[:end])
                if not buffer.startswith(b"WARC/") or not length:
                    raise ValueError("not a WARC record")
                need = end + 4 + int(length[1]) + 4
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer:
        raise ValueError("the archive ends inside a record")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files (column ``archive``) with a gzip member per record,
    each with an index file ``.idx`` beside it (a JSON line per record), and
    return the index of all: ``archive, position, size, record_type,
    record_id``. An archive without records leaves no file."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            target, at, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
            with _open(target, "w") as out:
                for record in whole_records(inflated(path)):
                    headers, _ = split_record(record)
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = member.compress(record) + member.flush()
                    out.write(data)
                    rows.append((target, at, len(data), headers.get("warc-type"), headers.get("warc-record-id")))
                    at += len(data)
            index = pd.DataFrame(rows, columns=["archive", "position", "size", "record_type", "record_id"])
            with _open(target.removesuffix(".warc.gz") + ".idx", "w") as out:
                for row in index.drop(columns="archive").to_dict("records"):
                    out.write(json.dumps(row).encode() + b"\n")
            yield index

    tasks = max(1, archives.count())
    return stored(archives.repartition(tasks).mapInPandas(rewrite, INDEX_COLUMNS), "index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index lists, each by its position: ``page_id,
    url, record_type, payload`` (null for revisits), ``payload_bytes,
    payload_digest`` and ``refers_to``. Raises ValueError where a payload does
    not match its digest."""
    number = re.compile(r"<urn:page:(-?\d+)>")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, rows in batch.groupby("archive", sort=False):
                with _open(path, "r") as file:
                    for part in range(0, len(rows), 256):
                        found = []
                        for position, size in rows[["position", "size"]].iloc[part : part + 256].itertuples(index=False):
                            file.seek(position)
                            headers, block = split_record(zlib.decompress(file.read(size), 31))
                            http, _, payload = block.partition(b"\r\n\r\n")
                            digest = headers["warc-payload-digest"].removeprefix("sha1:")
                            page, original = (number.match(headers.get(h, "")) for h in ("warc-record-id", "warc-refers-to"))
                            if not original and payload_digest(payload) != digest:
                                raise ValueError(f"damaged record at {position} in {path}")
                            length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            found.append(
                                (page and int(page[1]), headers.get("warc-target-uri"), headers["warc-type"], None if original else payload, length, digest, original and int(original[1]))
                            )
                        yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return index.mapInPandas(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archive_pages(
    pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Archive pages and normalise the archives; returns the record index, for
    :func:`read_records`. Files go to the session's shared folder.

    The payload is the page in UTF-8, empty for null. Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id is
    stored as a response and the others as revisits of it. Repeated rows each
    get a record; equal ids with equal payloads are all responses. A null id
    gives a record without a number; a null URL one without a target.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    )
    folder = job_dir(pages.sparkSession, "llm", "warc")
    archives = write_archives(with_originals(rows, least_bytes), f"{folder}/streams")
    return normalise_archives(archives, f"{folder}/records")
