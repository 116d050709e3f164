"""Write pages as WARC archives and read archives back, damaged ones included.

Records are gzip members, written through Spark's own file commit. The reader
checks each record's length and digest; where a check fails it searches for the
next gzip member or version line that passes, inside a member with many records
too, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value
from ridewatch.session import stored

RECORDS_PER_FILE = 1000
MIN_REVISIT_BYTES = 1000
INFLATED_AT_ONCE = 1 << 16
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, position long, record_type string, record_id string, target_uri string, payload_bytes long, "
           "payload_digest string, refers_to string, payload binary, gap_bytes long")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds the same payload."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at a version line and where it ends, or None if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/", at) or head_end < 0:
        return None
    fields = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not length.isdecimal():
        return None
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    block = data[start:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(block).digest()).decode():
        return None
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    return {"fields": fields, "payload": payload}, end + 4


def _inflated(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member holds up to its end or first error, where reading stopped, and whether the member is whole."""
    member, out, step = zlib.decompressobj(31), [], INFLATED_AT_ONCE
    while step and at < len(data) and not member.eof:
        before = member.copy()
        try:
            out.append(member.decompress(data[at:at + step]))
            at = min(at + step, len(data))
        except zlib.error:  # what precedes the error is read in smaller steps
            member, step = before, step // 2
    return b"".join(out), at - len(member.unused_data), member.eof


def _packed_size(data: bytes, at: int, plain: int) -> int:
    """Bytes of the gzip member that its first ``plain`` decompressed bytes take."""
    member = zlib.decompressobj(31)
    member.decompress(memoryview(data)[at:], plain - 1)  # the last byte is left out, as an error may follow it
    return len(data) - at - len(member.unconsumed_tail)


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, dict | None, int]]:
    """Records of an archive with their positions; a gap is None with its number of bytes.

    What a gzip member holds has the position of the member. A gap between its
    records counts decompressed bytes; where the member itself is damaged, the
    gap after its last record counts those of the archive. A record alone in a
    damaged member is a gap, as only the member's check covers the record's head.
    Without ``packed``, gzip members are not looked for.
    """
    at, gap, size = 0, None, len(data)
    while at < size:
        found, end = [], at
        if packed and data.startswith(b"\x1f\x8b", at):
            plain, stop, whole = _inflated(data, at)
            inner = list(salvage(plain, packed=False))
            if any(one for _, one, _ in inner) and (whole or len(inner) > 1):
                if not whole:
                    lost = inner.pop()[2] if inner[-1][1] is None else 0
                    stop = at + _packed_size(data, at, len(plain) - lost)
                found, end = [(one, n if one is None else stop - at) for _, one, n in inner], stop
            elif whole and not plain:
                end = stop
            elif whole:
                gap, at = at if gap is None else gap, stop
                continue
        elif one := read_record(data, at):
            found, end = [(one[0], one[1] - at)], one[1]
        if end > at:
            if gap is not None:
                yield gap, None, at - gap
                gap = None
            for one, n in found:
                yield at, one, n
            at = end
            continue
        gap = at if gap is None else gap
        next_at = [p for p in (data.find(b"\x1f\x8b\x08", at + 1) if packed else -1, data.find(b"WARC/1.", at + 1)) if p >= 0]
        at = min(next_at, default=size)
    if gap is not None:
        yield gap, None, size - gap


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page into a new folder of gzipped WARC files.

    Of pages with equal contents of at least 1000 bytes the one with the largest
    key is written whole and the others refer to it. Null and empty pages are
    empty responses. Rows with the same key are records with the same id.
    """
    content = F.coalesce(F.col(html), F.lit("")).cast("binary")
    own = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), content.alias("payload"))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    repeated = (own.where(large).select("key", F.sha1("payload").alias("digest")).groupBy("digest")
                .agg(F.max("key").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    repeated = stored(repeated, "archives")  # mostly small; if not, its join partitions can be split
    joined = (own.withColumn("digest", F.when(large, F.sha1("payload"))).join(repeated, "digest", "left")
              .select("key", "url", "payload", F.when(F.col("last") != F.col("key"), F.col("last")).alias("refers_to")))

    def members(batches):
        for batch in batches:
            out = []
            for key_, url_, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                whole = record(key_.as_py(), url_.as_py(), payload.as_py(), refers_to.as_py(), date)
                member = gzip.compress(whole, 6, mtime=0)
                # The file writer ends each row with a zero byte: the last one of a member under 16 MB, or of an empty one.
                out.append((member if not member[-1] else member + _EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.binary())})

    (joined.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records that can be recovered from the WARC files of a folder, and the gaps between them.

    A gap has ``gap_bytes`` and no record type. Each file is read by one task, up
    to Spark's limit of 2 GB for a binary file. Digests are lower-case hex.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for at, one, size in salvage(content.as_py()):
                    if one is None:
                        rows.append({"file": file.as_py(), "position": at, "gap_bytes": size})
                        continue
                    f, payload = one["fields"], one["payload"]
                    digest = f.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append({
                        "file": file.as_py(), "position": at, "record_type": f.get("warc-type"), "record_id": f.get("warc-record-id"),
                        "target_uri": f.get("warc-target-uri"), "payload": payload, "refers_to": f.get("warc-refers-to"),
                        "payload_bytes": int(f.get("payload-length", len(payload))),
                        "payload_digest": base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest()})
                    if len(rows) == 256:
                        yield _table(rows, names)
                        rows = []
                if rows:
                    yield _table(rows, names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORDS)


def _table(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"position": pa.int64(), "payload_bytes": pa.int64(), "gap_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names)


ship_by_value(__name__)
