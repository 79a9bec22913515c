"""Web archives of pages: one Zstandard frame per WARC record, sharing a dictionary.

An archive file starts with a skippable frame that holds the compression dictionary; then each
record is a frame of its own. Spark's text writer puts the frames into files: each row is one frame, and the
"line separator" is an empty skippable frame, which readers pass over. So archives are written
wherever Spark can write, by Spark's own commit protocol.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
import zstandard

from roadwatch.llm.common import column

SALTS = 64  # parts into which the pages with one payload are dealt
SAMPLE_PAGES = 400  # pages from which the dictionary is trained
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"  # begins the skippable frame that holds a dictionary
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"  # a skippable frame without content
RECORD_DATE = "1970-01-01T00:00:00Z"  # tables of pages don't say when a page was fetched

RECORD = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("record_type", StringType()),
        StructField("refers_to", LongType()),
        StructField("payload_bytes", LongType()),
        StructField("payload_digest", StringType()),
        StructField("payload", BinaryType()),
    ]
)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: the page that holds the same payload, null where a page holds its own.

    Takes and keeps the columns page_id, url and payload. Of pages with equal payloads of at least
    ``min_bytes`` bytes, the largest id holds it. Each payload's pages are dealt into ``SALTS`` parts,
    which are reduced first, so a payload that a third of all pages share isn't gathered anywhere.
    """
    # Rows with the same id stay in one part: the part is a hash of the id.
    keyed = pages.withColumns({"digest": F.sha1("payload"), "part": F.pmod(F.xxhash64("page_id"), F.lit(SALTS))})
    parts = keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest", "part")
    parts = parts.agg(F.max("page_id").alias("newest"))
    newest = parts.groupBy("digest").agg(F.max("newest").alias("holder"), F.collect_list("part").alias("parts"))
    holders = newest.select("digest", "holder", F.explode("parts").alias("part"))
    return keyed.join(holders, ["digest", "part"], "left").select(
        "page_id", "url", "payload", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")
    )


def record_of(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that refers to the response with the same payload."""
    digest = b32encode(sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    content = http if refers_to is not None else http + payload
    url = (url or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(content)}",
    ]
    if refers_to is not None:
        head.insert(6, f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + content + b"\r\n\r\n"


def parsed_record(record: bytes) -> tuple:
    """The fields of ``RECORD``, after checking the record's version, lengths and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1":
        raise ValueError(f"not a WARC 1.1 record: {version[:40]!r}")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: {len(rest) - 4} bytes of content, not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its length or digest")
    url = fields["WARC-Target-URI"].replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    held = payload if fields["WARC-Type"] == "response" else None
    return number("WARC-Record-ID"), url, fields["WARC-Type"], number("WARC-Refers-To"), size, digest, held


def trained_dictionary(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> bytes:
    """A compression dictionary from the first 16 KB of about ``sample_pages`` pages; empty if they are too few."""
    every = max(1, pages.count() // sample_pages)
    rows = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    rows = rows.select(F.substring("payload", 1, 16384).alias("start")).limit(2 * sample_pages).collect()
    samples = [bytes(row["start"]) for row in rows if row["start"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Writes one record per page into Zstandard-compressed WARC files in ``folder``.

    A page whose payload another page holds becomes a revisit record without it. Null html is an
    empty payload and a null url an empty one; pages need an id. The folder must not exist yet.
    Each task writes one file, so Spark's partition size bounds the archives.
    """
    payload = F.encode(F.coalesce(column(html).cast("string"), F.lit("")), "utf-8")
    source = pages.select(column(page_id).cast("long").alias("page_id"), column(url).cast("string").alias("url"), payload.alias("payload"))
    dictionary = trained_dictionary(source)
    separator = EMPTY_FRAME.encode()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array([DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary], pa.binary())], ["frame"]
        )
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        by_level = [zstandard.ZstdCompressor(level=n, dict_data=shared, write_checksum=True) for n in (3, 1, 5, 9)]
        for batch in batches:
            out = []
            for row in zip(*(values.to_pylist() for values in batch.columns)):
                packed = (compressor.compress(record_of(*row)) for compressor in by_level)
                # The separator can't stand inside a frame, in case someone splits files at it.
                out.append(next((frame for frame in packed if separator not in frame), None))
                if out[-1] is None:
                    raise ValueError(f"page {row[0]} can't be stored")
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    rows = with_revisits(source, min_bytes).mapInArrow(frames, "frame binary")
    rows.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def frame_ends(data: memoryview) -> Iterator[tuple[int, int]]:
    """(start, end) of each Zstandard frame, skippable ones included, from the frames' own headers."""
    at = 0
    while at < len(data):
        start = at
        if data[at] & 0xF0 == 0x50 and bytes(data[at + 1 : at + 4]) == DICTIONARY_FRAME[1:]:
            at += 8 + int.from_bytes(data[at + 4 : at + 8], "little")
        else:
            checked = zstandard.get_frame_parameters(data[at : at + 18]).has_checksum
            at += zstandard.frame_header_size(data[at : at + 18])
            last = False
            while not last:
                block = int.from_bytes(data[at : at + 3], "little")
                last, kind, size = block & 1, block >> 1 & 3, block >> 3
                at += 3 + (1 if kind == 1 else size)  # a block of one repeated byte stores it once
            at += 4 * checked
        if at > len(data):
            raise ValueError("the archive ends within a frame")
        yield start, at


def records_of(archive: bytes) -> Iterator[tuple]:
    """The parsed records of an archive, decompressed frame by frame with the dictionary that leads it."""
    data, reader = memoryview(archive), zstandard.ZstdDecompressor()
    for start, end in frame_ends(data):
        if data[start] & 0xF0 == 0x50:
            if start == 0 and data[0] == DICTIONARY_FRAME[0] and end > 8:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8:end])))
            continue
        yield parsed_record(reader.decompress(data[start:end]))


def read_archives(spark, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``, with the columns of ``RECORD``.

    Versions, lengths, checksums and digests are validated; a damaged record fails the read. The payload
    of a revisit is null, its size and digest are those of the full payload. Without ``payloads``
    they are checked but not returned.
    """
    schema = RECORD if payloads else StructType(RECORD.fields[:-1])
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[k] for row in rows], types[k]) for k in range(len(schema.fields))]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                rows = []
                for record in records_of(value.as_py()):
                    rows.append(record)
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)
