"""WARC archives compressed with Zstandard: one frame per record behind a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, then has one Zstandard
frame for each record.  Archives are written and read through Spark's own file sources, so
they can lie in any store that the cluster reaches, and a retried task replaces its file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import row_batches, written

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# An empty skippable frame: the text writer puts it between records, readers step over it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_FRAME = pa.schema([("frame", pa.binary())])
_RECORD = pa.schema([
    ("archive", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string()),
])
RECORD_COLUMNS = ("archive string, record_type string, record_id string, target_uri string, "
                  "refers_to string, payload_digest string, payload_bytes long, "
                  "payload binary, problem string")


def with_revisits(records: DataFrame, key: str, uri: str, payload: str,
                  least_bytes: int = 100) -> DataFrame:
    """Columns key, target_uri, payload, digest and refers_to: which record a repeated payload revisits.

    Of records with equal payloads of at least ``least_bytes``, those with the smallest key
    are responses (``refers_to`` null) and the others refer to that key.  A null payload is
    an empty one.  Only payloads that occur twice or more enter the table of first records.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = records.select(F.col(key).alias("key"), F.col(uri).alias("target_uri"),
                          body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = written(
        rows.filter(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min("key").alias("first_key"), F.count("*").alias("n"))
        .filter("n > 1").select(F.col("digest").alias("repeated"), "first_key"))
    return rows.join(firsts, F.col("digest") == F.col("repeated"), "left").select(
        "key", "target_uri", "payload", "digest",
        F.when(F.col("first_key") != F.col("key"), F.col("first_key")).alias("refers_to"))


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   dictionary_bytes: int = 32_768) -> None:
    """Write one archive per partition of ``records`` into the new folder ``path``.

    Columns: record_id, target_uri, refers_to (strings), payload (binary), digest (SHA-256
    in hexadecimal).  A record with ``refers_to`` is a revisit: it keeps the HTTP header,
    whose Content-Length tells the payload's size, and leaves out the payload.
    """
    columns = records.select("record_id", "target_uri", "refers_to", "payload", "digest")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            compressor = None
            for batch in batches:
                built = [_record(*row, date) for row in zip(*(c.to_pylist() for c in batch.columns))]
                if compressor is None and built:
                    dictionary = _dictionary(built, dictionary_bytes)
                    if dictionary:
                        content = dictionary.as_bytes()
                        yield (DICTIONARY_MAGIC.to_bytes(4, "little")
                               + len(content).to_bytes(4, "little") + content,)
                    compressor = zstandard.ZstdCompressor(
                        level=3, dict_data=dictionary, write_checksum=True)
                for record in built:
                    yield (compressor.compress(record),)

        yield from row_batches(rows(), _FRAME, size=lambda row: len(row[0]))

    (columns.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True,
                  strict: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``.

    Checks the version line, the required fields, both lengths and the payload's SHA-256.
    A bad record or a cut-off frame fails the read, or with ``strict`` off gives a row that
    says so in ``problem``.  ``payloads=False`` leaves the payload column null.
    An archive without a dictionary is read as well.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for data, problem in _frames(memoryview(content.as_buffer())):
                        row = _parse(data, problem)
                        if strict and row[-1]:
                            raise ValueError(f"{name}: {row[-1]}")
                        yield (name, *row[:-2], row[-2] if payloads else None, row[-1])

        yield from row_batches(rows(), _RECORD, size=lambda row: len(row[7] or b""))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORD_COLUMNS)


def _record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes,
            digest: str, date: str) -> bytes:
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"),
              ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", "".join((uri or record_id).split())),
              ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on the first records, or none where they are too few."""
    samples = [record[:8192] for record in records[:400]]
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


def _frames(content: memoryview) -> Iterator[tuple[bytes, str | None]]:
    """Each record's bytes, with what is wrong with its frame."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic = int.from_bytes(content[at:at + 4], "little")
        if magic in SKIPPABLE_MAGICS:
            end = at + 8 + int.from_bytes(content[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                dictionary = bytes(content[8:end])
                if dictionary[:4] == ZSTD_MAGIC:
                    dictionary = decompressor.decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(dictionary))
            if end > len(content):
                yield b"", "the archive ends inside a skippable frame"
            at = end
            continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof and at < len(content):
                piece = content[at:at + 65_536]
                parts.append(frame.decompress(piece))
                at += len(piece)
        except zstandard.ZstdError as error:
            yield b"", f"a frame can't be decoded: {error}"
            return
        at -= len(frame.unused_data) if frame.eof else 0
        yield b"".join(parts), None if frame.eof else "the archive ends inside a frame"


def _parse(data: bytes, problem: str | None) -> tuple:
    """Type, id, URI, referred id, digest, payload length, payload and problem of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip()
              for name, _, value in (line.partition(":") for line in lines)}
    block, http, payload, stated = rest[:-4], b"", b"", ""
    missing = [name for name in REQUIRED_FIELDS if not fields.get(name)]
    if problem is None:
        if not version.startswith("WARC/1."):
            problem = "the record has no WARC version line"
        elif missing:
            problem = f"the record lacks {missing[0]}"
        elif fields["content-length"] != str(len(block)) or rest[-4:] != b"\r\n\r\n":
            problem = f"{fields['warc-record-id']}: its length is not its Content-Length"
    kind = fields.get("warc-type")
    length = len(block)
    if problem is None and fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = next((line[15:].strip().decode("ascii", "replace") for line in http.split(b"\r\n")
                       if line.lower().startswith(b"content-length:")), "")
        length = int(stated) if stated.isdecimal() else len(payload)
        if kind == "response" and length != len(payload):
            problem = f"{fields['warc-record-id']}: its payload is not as long as stated"
    elif problem is None:
        payload = block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    if (problem is None and kind == "response" and digest and len(digest) == 64
            and hashlib.sha256(payload).hexdigest() != digest):
        problem = f"{fields['warc-record-id']}: its payload does not have the stated digest"
    return (kind, fields.get("warc-record-id", "").strip("<>") or None,
            fields.get("warc-target-uri"), fields.get("warc-refers-to", "").strip("<>") or None,
            digest, length, payload, problem)
