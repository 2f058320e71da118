"""WARC archives: writing page captures, giving every record its own gzip member, and reading back.

Spark's text writer puts a whole file into one gzip stream, in which no record
can be reached without inflating all before it. ``normalise_archives``
inflates each such stream once, writes every record as a member of its own,
and puts an index of offsets beside the archive. All files go through Spark's
readers and writers, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, the usual form of WARC payload digests."""
    digest = F.sha1(payload)
    letters = []
    for i in range(1, 41, 5):
        bits = F.conv(F.substring(digest, i, 5), 16, 10).cast("int")
        letters += [F.substr(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def capture_records(pages: DataFrame, date: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                    html_col: str = "html") -> DataFrame:
    """One WARC record (column ``record``) for each page; later captures of an equal payload become revisits.

    Of equal payloads of ``min_bytes`` or more, the smallest id is the
    response. A null payload is empty; a null url is left out of the header; a
    page with a null id is always a response and has the record id
    ``<urn:page:>``.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col).cast("string"), r"[\r\n]", "").alias("url"),
                        F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    first = rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first_id"))
    revisit = F.coalesce(F.col("first_id") != F.col("id"), F.lit(False))
    uri = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.decode("payload", "UTF-8")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(uri(F.col("id")), F.lit("<urn:page:>"))), line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("X-Payload-Length", F.octet_length("payload").cast("string")),
        line("WARC-Refers-To", F.when(revisit, uri(F.col("first_id")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n"))
    return rows.join(first, "digest", "left").select(record.alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records (each without its last line end) as files that are one gzip stream each."""
    records.write.text(path, compression="gzip", lineSep="\r\n")


def _records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, block and full bytes of each record in a stream of pieces."""
    held = bytearray()
    ended = False
    while True:
        head = held.find(b"\r\n\r\n")
        if head >= 0:
            fields = dict(x.split(": ", 1) for x in held[:head].decode().split("\r\n")[1:] if ": " in x)
            end = head + 4 + int(fields["Content-Length"])
            if len(held) >= end + 4:
                yield fields, bytes(held[head + 4:end]), bytes(held[:end + 4])
                del held[:end + 4]
                continue
        if ended:
            if held:
                raise ValueError("the archive ends within a record")
            return
        piece = next(stream, None)
        ended = piece is None
        held += piece or b""


def _inflated(data: bytes, read: int = 1 << 14, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file with any number of members, in pieces. Each member gets only slices of the file."""
    view, at = memoryview(data), 0
    while at < len(view):
        member = zlib.decompressobj(31)
        while not member.eof:
            given = view[at:at + read]
            piece = member.decompress(given, step)
            at += len(given) - len(member.unconsumed_tail) - len(member.unused_data)
            if piece:
                yield piece
            elif not given and not member.eof:
                raise ValueError("the gzip stream is cut off")


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            name = hashlib.sha1(path.encode()).hexdigest()[:16] + ".warc.gz"
            archive, index = bytearray(), []
            for fields, _, record in _records(_inflated(content.as_py())):
                member = gzip.compress(record, 4, mtime=0)
                index.append("\t".join((fields["WARC-Record-ID"], fields["WARC-Type"], name, str(len(archive)), str(len(member)))) + "\n")
                archive += member
            if archive and archive[-1]:  # see normalise_archives: the last byte must be zero
                archive += gzip.compress(b"", mtime=0)
            if archive:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["archive", "index"]), pa.array([name] * 2), pa.array([bytes(archive[:-1]), "".join(index).encode()])],
                    ["kind", "name", "value"])


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite gzip files of WARC records with one member for each record, and an index beside them.

    Below ``target``, ``kind=archive/name=...`` holds each archive and
    ``kind=index/name=...`` its lines of record id, type, archive, offset and
    length. A source file is inflated once, record by record.

    The files are written by Spark's text writer, which ends every row with a
    separator. A gzip member under 16 MB ends with a zero byte, so a zero byte
    is the separator and the last byte of the archive is left to it; a larger
    last record is followed by an empty member. An index ends with a line that
    holds only the zero byte.
    """
    (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path", "content")
     .mapInArrow(_normalise, "kind string, name string, value binary")
     .select("kind", "name", F.col("value").cast("string").alias("value"))
     .write.partitionBy("kind", "name").text(target, lineSep="\0"))


def _of_kind(files: DataFrame, kind: str) -> DataFrame:
    """The files of one kind; a target without any archive has none, nor the column."""
    return files.filter(F.col("kind") == kind) if "kind" in files.columns else files


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """The index of normalised archives: ``record_id, record_type, archive, offset, length``."""
    field = F.split("value", "\t")
    return (_of_kind(spark.read.text(target), "index").filter(F.col("value") != "\0")
            .select(field[0].alias("record_id"), field[1].alias("record_type"), field[2].alias("archive"),
                    field[3].cast("long").alias("offset"), field[4].cast("long").alias("length")))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            rows: list[tuple] = []
            held = 0
            for fields, block, _ in _records(_inflated(content.as_py())):
                payload = block.partition(b"\r\n\r\n")[2]
                whole = fields["WARC-Type"] == "response"
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"),
                             len(payload) if whole else int(fields["X-Payload-Length"]), digest, payload if whole else None))
                held += len(payload)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """Every record of normalised archives with its payload.

    The size and digest of a response are taken from the payload itself; those
    of a revisit, which has none, from its header.
    """
    return (_of_kind(spark.read.format("binaryFile").load(target), "archive").select("content")
            .mapInArrow(_parse, "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"))
