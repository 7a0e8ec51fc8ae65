"""Write and read WARC archives compressed with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds its dictionary, followed by one
frame per record, so that a reader can start at any record.  Archives are written by
the tasks into a shared folder and read back as streams, one record at a time.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Magic number of the skippable frame that carries a dictionary, and of a dictionary.
SKIPPABLE, DICTIONARY = 0x184D2A5D, b"\x37\xa4\x30\xec"
#: Bytes of records from which an archive's dictionary is trained, its size, and the
#: archive size after which a task begins another.
SAMPLE, DICTIONARY_BYTES, ARCHIVE_BYTES = 2 << 20, 64 << 10, 256 << 20
#: Longest record that the reader accepts: the longest value that Spark holds, and its headers.
LONGEST = (2 << 30) + (1 << 20)
ID = "urn:x-record:"


class WarcError(ValueError):
    """An archive that does not follow the format."""


def encode_record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = [b"WARC/1.1", f"WARC-Type: {kind}".encode()]
    lines += [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', '', v)}".encode() for k, v in headers.items()]
    return b"\r\n".join([*lines, f"Content-Length: {len(block)}".encode(), b"", block, b"", b""])


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, with lower-case names, and block of one record; raises if it is malformed."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", first):
        raise WarcError("a record does not begin with a WARC version and headers")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing or not headers["content-length"].isdigit():
        raise WarcError(f"a record lacks {', '.join(sorted(missing)) or 'a numeric content-length'}")
    if len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise WarcError(f"record {headers['warc-record-id']} is not as long as its headers say")
    return headers, rest[:-4]


def write_archive(out: BinaryIO, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> int:
    """Write records until ``limit`` bytes are reached; returns how many."""
    sample: list[bytes] = []
    while sum(map(len, sample)) < SAMPLE and (record := next(records, None)) is not None:
        sample.append(record)
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:1 << 16] for r in sample])
    except zstandard.ZstdError:  # too few or too short records
        trained = None
    if trained is not None:
        raw = trained.as_bytes()
        out.write(struct.pack("<II", SKIPPABLE, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    size = count = 0
    for record in itertools.chain(sample, records):
        frame = compressor.compress(record)
        out.write(frame)
        size, count = size + len(frame), count + 1
        if size >= limit and count >= len(sample):
            break
    return count


def read_archive(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, from a stream of any length."""
    data, shared = source.read(chunk), None
    while len(data) >= 8 and 0x184D2A50 <= struct.unpack("<I", data[:4])[0] <= 0x184D2A5F:
        magic, size = struct.unpack("<II", data[:8])
        while len(data) < 8 + size and (more := source.read(chunk)):
            data += more
        if len(data) < 8 + size:
            raise WarcError("the archive ends within a skippable frame")
        if magic == SKIPPABLE:
            raw = data[8:8 + size]
            if not raw.startswith(DICTIONARY):  # the dictionary may itself be compressed
                raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
            shared = zstandard.ZstdCompressionDict(raw)
        data = data[8 + size:] or source.read(chunk)
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    while data:
        frame, parts, length = decompressor.decompressobj(), [], 0
        while not frame.eof:
            if not data and not (data := source.read(chunk)):
                raise WarcError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data, length = b"", length + len(parts[-1])
            if length > LONGEST:
                raise WarcError("a record is longer than this reader accepts")
        yield decode_record(b"".join(parts))
        data = frame.unused_data or source.read(chunk)


def write_pages(pages: DataFrame, folder: str, least: int = 100, page_id: str = "page_id", url: str = "url",
                payload: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder``; returns their ``path`` and ``records``.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest id is
    a response and the others are revisits that name it; all others are responses.  A
    null payload is empty, a null URL is left out, a page with a null id gets a random
    record id, rows that repeat get a record each, an empty table gives no archive, and other columns are ignored.  ``folder`` is a URI that all executors
    reach.  A task that runs again writes new files, and only those it reports count.
    """
    body = F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"), body.alias("body"),
                        F.when(F.octet_length(body) >= least, F.sha2(body, 256)).alias("digest"))
    alone = F.xxhash64("page_id", "url").cast("string")  # meets no digest, and spreads short payloads over all tasks
    copies = (rows.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and first is not null").select(F.col("digest").alias("_digest"), "first"))
    marked = (rows.join(copies, F.coalesce("digest", alone) == F.col("_digest"), "left")
              .select("page_id", "url", "body", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page, address, content, refers in zip(*(c for c in batch.columns)):
                page, address, content, refers = page.as_py(), address.as_py(), content.as_py(), refers.as_py()
                headers = {"WARC-Record-ID": f"<{ID}{page}>" if page is not None else f"<{uuid.uuid4().urn}>", "WARC-Date": now,
                           "WARC-Payload-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}",
                           "Content-Type": "application/http; msgtype=response"}
                if address is not None:
                    headers["WARC-Target-URI"] = address
                answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n".encode()
                if refers is None:
                    yield encode_record("response", headers, answer + content)
                else:
                    headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                "WARC-Refers-To": f"<{ID}{refers}>"}
                    yield encode_record("revisit", headers, answer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        rows = records(batches)
        while (first := next(rows, None)) is not None:
            name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                count = write_archive(out, itertools.chain([first], rows))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], names=["path", "records"])

    return marked.mapInArrow(write, "path string, records long").checkpoint()


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``, whose headers, lengths and digests are checked.

    Returns ``page_id`` and ``refers_to`` (null where a record id is not of this module's
    making), ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` and ``payload``,
    which is null for revisits.
    """
    def number(value: str | None) -> int | None:
        found = re.fullmatch(rf"<{ID}(-?\d+)>", value or "")
        return int(found[1]) if found else None

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def rows(path: str) -> Iterator[tuple]:
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_stream(place, compression=None) as source:
            for headers, block in read_archive(source):
                answer, _, payload = block.partition(b"\r\n\r\n")
                digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
                size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", answer)
                whole = headers["warc-type"] == "response"
                if whole and (not size or len(payload) != int(size[1]) or hashlib.sha256(payload).hexdigest() != digest):
                    raise WarcError(f"the payload of {headers['warc-record-id']} does not fit its length or digest")
                yield (number(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
                       int(size[1]) if size else None, digest, number(headers.get("warc-refers-to")), payload if whole else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = itertools.chain.from_iterable(map(rows, batch.column(0).to_pylist()))
            while part := list(itertools.islice(found, 200)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names=names)

    return archives.select("path").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")
