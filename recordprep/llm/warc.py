"""WARC archives in Zstandard: one frame for each record, with the dictionary in a leading skippable frame.

``write_warc`` stores pages.  A payload of at least ``SHARED_BYTES`` bytes is kept
once, in the response of its smallest page id; every other page with equal
bytes becomes a revisit that refers to it.  Each archive trains a dictionary on its
first pages, since small pages compress poorly alone.  ``read_warc`` checks what it
reads: the version line, the declared length of each record, one whole record for
each frame, and the payload's digest.

An empty skippable frame stands between records, which Zstandard readers pass over.
A null page is an empty payload.  Rows that repeat the smallest page id of a payload are all responses.
A page without an id is stored without a record name and never referred to.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm.binary_files import read_binary, write_binary
from recordprep.llm.words import slices
from recordprep.sinks.storage import new_work_dir
from recordprep.sources import read_table

#: Payloads shorter than this are stored with every page.
SHARED_BYTES = 100
#: Size of a trained dictionary, and how many of an archive's first pages it learns from, in number and bytes.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_BYTES = 32 << 10, 500, 4 << 20

_DICTIONARY_MAGIC, _SKIP_MAGIC = 0x184D2A5D, 0x184D2A50
_BETWEEN = struct.pack("<II", _SKIP_MAGIC, 0).decode("ascii")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _dictionary(pages: list[str]) -> zstandard.ZstdCompressionDict | None:
    sample, size = [], 0
    for page in pages[:SAMPLE_PAGES]:
        sample.append(page.encode()[:SAMPLE_BYTES // 100])
        size += len(sample[-1])
        if size >= SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample, threads=0)
    except (zstandard.ZstdError, ValueError):  # too few pages, or too much alike
        return None


def _clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Payload-Length: {len(payload)}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.append(f"WARC-Target-URI: {_clean(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    return "\r\n".join([*head, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = None
    for batch in slices(batches, "html"):
        pages = batch.to_pylist()
        frames = []
        if packer is None:
            dictionary = _dictionary([p["html"] or "" for p in pages])
            packer = zstandard.ZstdCompressor(dict_data=dictionary) if dictionary else zstandard.ZstdCompressor()
            data = dictionary.as_bytes() if dictionary else b""
            frames.append(struct.pack("<II", _DICTIONARY_MAGIC, len(data)) + data)
        for p in pages:
            frames.append(packer.compress(_record(p["page_id"], p["url"], (p["html"] or "").encode(), p["digest"], p["refers_to"])))
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def write_warc(pages: DataFrame, path: str) -> None:
    """Store ``pages`` (``page_id`` long, ``url``, ``html`` strings) as archives in the new folder ``path``."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = F.octet_length("html") >= SHARED_BYTES
    first = pages.where(shared).groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first"))
    refers_to = F.when(shared & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    joined = pages.join(first, F.col("digest") == F.col("same"), "left").select("page_id", "url", "html", "digest", refers_to)
    write_binary(joined.mapInArrow(_write, "frame binary"), "frame", path, _BETWEEN)


def _frames(data: memoryview) -> Iterator[bytes]:
    """The content of each data frame of one archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = bytes(data[8:8 + size])
    if dictionary[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    at = 8 + size
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & ~0xF == _SKIP_MAGIC:
            at += 8 + size
            continue
        frame, content = opener.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a frame")
            part = data[at:at + (16 << 10)]
            content.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(content)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block of one whole record; raises ValueError for anything else."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not size.isdigit() or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes declares {size or 'no length'}")
    block = rest[:-4]
    if fields.get("warc-type") == "response" and fields.get("warc-payload-digest") != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"payload of {fields.get('warc-record-id')} doesn't match its digest")
    return fields, block


def _page(name: str | None) -> int | None:
    return int(name.removeprefix("<urn:page:").removesuffix(">")) if name else None


_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in map(parse_record, _frames(memoryview(content.as_buffer()))):
                rows.append({"page_id": _page(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
                             "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"), "payload_bytes": int(fields["warc-payload-length"]), "payload": block if fields["warc-type"] == "response" else None})
                size += len(block)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; the payload of a revisit is null, its digest and length are the full payload's."""
    return read_binary(spark, path).select("content").mapInArrow(_read, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return what each record says of its payload."""
    path = new_work_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
