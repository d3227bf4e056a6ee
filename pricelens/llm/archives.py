"""Web archives: WARC records in Zstandard files, one frame per record.

An archive begins with a skippable frame that holds the dictionary its records
were compressed with.  Spark writes the files itself, through its text writer,
so they can go to any store: the "line separator" between frames is an empty
skippable frame, which readers pass over.

Pages with equal payloads are stored once; the others are revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import stored
from pricelens.sources.tables import Workspace, read_table

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES, DICTIONARY_SAMPLES = 32_768, 500
#: Below this many repeated payloads, their digests go to every task; else the pages are shuffled.
FEW_DIGESTS = 1_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_OUT_BYTES = 8_000_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, trained on the first records, then one per record."""
    first = list(islice(records, DICTIONARY_SAMPLES))
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:
        pass  # too few or too uniform records: the archive does without
    if dictionary:
        data = dictionary.as_bytes()
        yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True, write_content_size=True)
    yield from map(compressor.compress, chain(first, records))


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends, from the sizes of its blocks."""
    flags = data[at + 4]
    end = at + zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        header = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = bool(header & 1), header >> 1 & 3, header >> 3
        end += 3 + (1 if kind == 1 else size)
    end += 4 * (flags >> 2 & 1)
    if end > len(data):
        raise ValueError("the archive is cut off inside a record")
    return end


def read_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded on its own."""
    data, at = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic >> 4 == DICTIONARY_MAGIC >> 4:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(data[8:end].tobytes())
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        else:
            end = frame_end(data, at)
            yield decompressor.decompress(data[at:end])
        at = end


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    start, *lines = head.split(b"\r\n")
    if not start.startswith(first):
        raise ValueError(f"expected {first.decode()}, found {start[:40]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def parse(data: bytes) -> tuple[str, str, str, str | None, int, str, bytes | None]:
    """Record id, type, URL, the id it refers to, payload bytes, payload digest and payload (None for revisits).

    Raises ValueError if a header is missing or a length or digest doesn't hold.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"a record has no {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes instead of {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_fields(http, b"HTTP/")["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its length and digest")
    return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri", ""), fields.get("warc-refers-to"),
            size, digest, None if revisit else payload)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += size(row)
        if held_bytes > _OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Writes ``(page_id, url, html)`` rows to ``path``, an archive per task.

    Of pages with equal payloads the one of largest id is the response.  A null page is
    an empty payload; repeated rows with the largest id are all responses.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.unhex(F.sha1("html")).alias("digest")
    repeated = stored(
        pages.select("page_id", digest).groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    few = repeated.count() <= FEW_DIGESTS
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to")
    linked = pages.withColumn("digest", digest).join(F.broadcast(repeated) if few else repeated, "digest", "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page_id.as_py(), url.as_py(), html.as_py().encode(), other.as_py(), when)
                   for batch in batches for page_id, url, html, other in zip(*batch.columns))
        return _batches(((f,) for f in frames(records)), pa.schema([("frame", pa.binary())]), lambda row: len(row[0]))

    written = linked.select("page_id", "url", "html", refers_to).mapInArrow(archive, "frame binary")
    written.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; corrupt archives raise an error."""
    names = "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, payload_digest string"
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string()] + [pa.binary()] * payloads
    schema = f"{names}, payload binary" if payloads else names
    arrow = pa.schema(list(zip((part.split()[0] for part in schema.split(", ")), kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (parse(data)[:len(kinds)] for batch in batches for archive in batch.column(0)
                for data in read_records(archive.as_py()))
        return _batches(rows, arrow, lambda row: 200 + len(row[-1] or b""))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what they hold."""
    path = Workspace(spark).path("archives")
    write_archives(read_table(spark, data_dir, "pages"), path)

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")

    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
