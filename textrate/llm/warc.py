"""Web archives (WARC 1.1) written and read by Spark, with payloads as a table of chunks.

Writing leaves each payload once: records with equal payloads refer to one
response.  Payloads of more than a chunk are written in HTTP's chunked transfer
coding, which puts a line end after every chunk.  Reading streams an archive
line by line; a payload becomes rows of record id and chunk number, each with
the length and digest up to there.  So a reading task never holds a record as a
whole, not even one without a line end of its own.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from textrate.llm.common import SALTS

#: Bytes of payload in a chunk row; only a payload's last one is shorter.
CHUNK = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as archives write digests."""
    hexed = F.sha1(payload)
    # Five hexadecimal digits are four base32 digits.
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _in_chunks(body: Column, size: Column) -> Column:
    """A text of ``size`` bytes in HTTP's chunked transfer coding: each chunk follows its length; an empty one is the end."""
    data = body.cast("binary")
    chunk = lambda at: F.concat(
        F.hex(F.least(F.lit(CHUNK).cast("long"), size - at)), F.lit(_END), F.substring(data, at.cast("int") + 1, F.lit(CHUNK)).cast("string"), F.lit(_END)
    )
    starts = F.sequence(F.lit(0).cast("long"), size.cast("long") - 1, F.lit(CHUNK).cast("long"))
    return F.concat(F.array_join(F.transform(starts, chunk), ""), F.lit(f"0{_END}{_END}"))


def write_archives(
    pages: DataFrame, path: str, record_id: str = "page_id", payload: str = "html", url: str = "url",
    date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
) -> None:
    """Write a record per row of ``pages`` into gzipped archives in the new folder ``path``.

    Of records with equal payloads of ``least_bytes`` or more, the one with the
    largest id is the response and the others revisit it; rows that share that
    largest id are all responses.  A null payload is an empty one, a null
    address is left out.  An empty table gives archives without records.
    ``date`` is the time of capture.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(record_id).alias("id"),
        F.regexp_replace(F.col(url), r"\s", "%20").alias("url"),
        body.alias("body"),
        F.octet_length(body).alias("bytes"),
        base32_sha1(body.cast("binary")).alias("digest"),
    ).withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    # Only payloads that repeat need a partner; each is copied to all salts, so that many equal pages meet it in many tasks.
    repeated = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "response", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    revisit = F.col("response").isNotNull() & (F.col("response") != F.col("id"))
    large = (F.col("bytes") > CHUNK) & ~revisit
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
        F.when(large, "Transfer-Encoding: chunked").otherwise(F.concat(F.lit("Content-Length: "), "bytes")),
        F.lit(_END * 2),
    )
    sent = F.when(revisit, "").when(large, _in_chunks(F.col("body"), F.col("bytes"))).otherwise(F.col("body"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    urn = lambda c: F.concat(F.lit("<urn:record:"), c, F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("response"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.octet_length("sent")),
        F.lit(_END),
    )
    records = rows.join(repeated, ["digest", "salt"], "left").withColumn("sent", sent).select(F.concat(header, http, "sent"))
    # Every record ends with two line ends, which the writer adds.
    records.write.option("lineSep", _END * 2).option("compression", "gzip").text(path)


def _fields(lines: Iterator[bytes]) -> dict[bytes, bytes]:
    """Header fields up to the empty line, names in lower case."""
    out = {}
    for line in lines:
        name, colon, value = line.strip().partition(b":")
        if not name:
            break
        out[name.lower()] = value.strip() if colon else b""
    return out


def _block(lines: Iterator[bytes], left: int) -> Iterator[bytes]:
    """The next ``left`` bytes of an archive, line by line."""
    while left:
        line = next(lines, None)
        if line is None:
            raise ValueError("an archive ends within a record")
        yield line[:left]
        left -= min(left, len(line))


def _payload(block: Iterator[bytes], http: dict[bytes, bytes]) -> Iterator[bytes]:
    """The payload in a record's block, piece by piece, without its transfer coding."""
    if http.get(b"transfer-encoding", b"").lower() != b"chunked":
        yield from block
        return
    for line in block:
        left = int(line.partition(b";")[0], 16)
        if not left:
            break
        # The line end after a chunk belongs to the coding.
        left += len(_END)
        while left > 0:
            piece = next(block, None)
            if piece is None or len(piece) > left:
                raise ValueError("a chunk has another length than it says")
            left -= len(piece)
            yield piece[: len(piece) - max(0, len(_END) - left)]
    for _ in block:  # fields after the last chunk
        pass


def read_records(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Chunk rows of all records in ``lines`` (with their line feeds); see ``read_archives``."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(lines)
        text = lambda name: head[name].decode("utf-8", "replace").removeprefix("<").removesuffix(">") if name in head else None
        block, http = _block(lines, int(head[b"content-length"])), {}
        if head.get(b"content-type", b"").startswith(b"application/http"):
            http = _fields(block)
        record = (text(b"warc-record-id"), text(b"warc-type"), text(b"warc-target-uri"), text(b"warc-refers-to"))
        if record[1] == "revisit":
            for _ in block:
                pass
            digest = (text(b"warc-payload-digest") or "").removeprefix("sha1:")
            yield (*record, 0, b"", int(http.get(b"content-length", 0)), digest, True)
            continue
        digest, total, number, held = hashlib.sha1(), 0, 0, bytearray()
        for piece in _payload(block, http):
            held += piece
            while len(held) > CHUNK:  # a full chunk waits, since it may be the last
                chunk = bytes(held[:CHUNK])
                del held[:CHUNK]
                digest.update(chunk)
                total += CHUNK
                yield (*record, number, chunk, total, _base32(digest), False)
                number += 1
        digest.update(held)
        yield (*record, number, bytes(held), total + len(held), _base32(digest), True)


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives in ``path``, one row per chunk of payload.

    ``record_id``, ``record_type``, ``target_uri`` and ``refers_to`` come from
    the record's header; ``chunk_no`` counts from 0; ``payload_bytes`` and
    ``payload_digest`` cover the payload up to and with this chunk, so the row
    marked ``last`` has those of the whole.  An empty payload is one empty
    chunk.  A revisit has one empty chunk and the length and digest of the
    payload it stands for.  An archive is read by one task, many by many.
    Archives from elsewhere may hold payloads as they are; their longest line
    is held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (v.as_py() + b"\n" for batch in batches for v in batch.column(0))
        rows, size = [], 0
        for row in read_records(lines):
            rows.append(row)
            size += len(row[5])
            if size > 8 * CHUNK or len(rows) >= 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["record_id", "record_type", "target_uri", "refers_to", "chunk_no", "chunk", "payload_bytes", "payload_digest", "last"]
    types = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(
        run,
        "record_id string, record_type string, target_uri string, refers_to string, chunk_no int, chunk binary, "
        "payload_bytes long, payload_digest string, last boolean",
    )
