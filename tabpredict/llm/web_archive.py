"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary.

Each archive file starts with a skippable frame that holds the dictionary,
trained on records of that archive, and continues with one Zstandard frame per
record, so a reader can start at any record. Equal payloads are stored once:
further captures become ``revisit`` records that name the stored one.

Spark's own text writer stores the files, a partition each, so they land
on any file system that Spark knows and a lost executor leaves no partial
archive. The writer ends every row with a separator; an empty skippable frame
serves as one, and decoders pass over it.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabpredict.llm.tables import broadcast_if_small, slices
from tabpredict.session import remove_scratch, scratch_path

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
_DICTIONARY_MAGIC = 0x184D2A5D
#: A skippable frame of no content: its magic number and a length of 0.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone, with the length of the payload it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_urn(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on records spread over the first batch; none if they are too few or too small to train on."""
    step = max(1, math.ceil(sum(map(len, records)) / TRAINING_BYTES))
    sample = [x[:TRAINING_BYTES] for x in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in slices(batches, 2000):
            records = [record(*row.values(), date) for row in batch.to_pylist()]
            frames = []
            if compressor is None and records:
                trained = _dictionary(records)
                frames.append(struct.pack("<II", _DICTIONARY_MAGIC, len(trained)) + trained)
                compressor = zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True)
            frames += [compressor.compress(x) for x in records]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` into archive files below ``path``, each of about 16 MB of payload.

    The payload is the UTF-8 text of ``html_col``, NULL counting as empty. Of
    records with equal payloads of at least 1000 bytes that with the largest id is
    stored in full and the others refer to it; rows that repeat this largest id
    are all stored in full, and so are payloads of rows without any id.
    ``date`` stands in every record as its capture date. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    sized = rows.select("page_id", "digest", F.octet_length("payload").alias("bytes"))
    stored = (sized.where(f"bytes >= {REVISIT_BYTES}").groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1 AND refers_to IS NOT NULL").drop("copies").checkpoint())
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    found = rows.join(broadcast_if_small(stored), "digest", "left").select(
        "page_id", "url", "payload", "digest", "refers_to",
        (F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))).alias("revisit"))
    (found.repartition(max(1, math.ceil(total / ARCHIVE_BYTES)), F.xxhash64("page_id", "url", "digest"))
     .mapInArrow(_write(date), "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", _SEPARATOR).option("compression", "none").text(path))


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of one archive file, decompressed one at a time."""
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == _DICTIONARY_MAGIC and size:
                trained = zstandard.ZstdCompressionDict(bytes(view[at + 8: at + 8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=trained)
            at += 8 + size
            continue
        reader = decompressor.decompressobj()
        content = reader.decompress(view[at:])
        at = len(view) - len(reader.unused_data)
        yield content


def parse(content: bytes) -> dict:
    """Page id, URL, type, payload length and digest of a record, the record it refers to, and its payload (None in a revisit)."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(urn[10:-1]) if len(urn) > 11 else None
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": length,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary())])


def _read(keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([_RECORDS.field(c) for c in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for content in records_of(archive.as_buffer()):
                    rows.append(parse(content))
                    held += len(content)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_archives(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """A row per record of the archives below ``path``; payloads are checked against their digests.

    Columns: page_id, url, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to, payload.
    """
    keep = columns or _RECORDS.names
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read(keep), ", ".join(f"{c} {kinds[_RECORDS.field(c).type]}" for c in keep))


def archive_round_trip(spark, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record; the archives are removed afterwards."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    found = read_archives(spark, path, _RECORDS.names[:1] + _RECORDS.names[2:6]).checkpoint()
    remove_scratch(spark, path)
    return found
