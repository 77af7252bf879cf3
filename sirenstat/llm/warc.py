"""WARC archives of web pages: segmented records, revisits and reassembly.

Archives are written by Spark's text writer: every record of the format ends
with two line breaks, which is the writer's line separator, so the files are
plain WARC (gzip as a whole) on any file system Spark can reach. A record
whose block exceeds the segment size continues in ``continuation`` records,
and bodies use chunked transfer framing, as crawlers store them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = 4096
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(body: bytes, size: int = CHUNK) -> bytes:
    """Chunked transfer framing: hexadecimal length, data, ..., length 0."""
    parts = [b"%x\r\n%s\r\n" % (len(body[i : i + size]), body[i : i + size]) for i in range(0, len(body), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes | None:
    """The body inside chunked framing; None if it is broken or cut short."""
    at, parts = 0, []
    while True:
        line = framed.find(b"\r\n", at)
        try:
            size = int(framed[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        if size < 0 or framed[line + 2 + size : line + 4 + size] != b"\r\n":
            return None
        parts.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: dict, segment_bytes: int) -> list[bytes]:
    """The WARC records of one page, without the separator after each."""
    uri = None if page["url"] is None else "".join(c for c in page["url"] if c not in "\r\n")
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page['page_id']} {page['url']} {page['copy']} {digest}")
    fields = {"WARC-Type": "revisit" if page["copy"] else "response", "WARC-Record-ID": f"<urn:uuid:{name}>",
              "WARC-Date": DATE, "WARC-Target-URI": uri, "Page-ID": page["page_id"],
              "WARC-Payload-Digest": f"sha1:{digest}", "Payload-Length": page["size"]}
    if page["copy"]:
        return [_record(fields | {"WARC-Profile": REVISIT, "Refers-To-Page-ID": page["refers_to"]}, b"")]
    block = HTTP_HEAD + to_chunks(page["payload"])
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    out = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(name, str(number))}>",
                            "WARC-Date": DATE, "WARC-Segment-Origin-ID": f"<urn:uuid:{name}>", "WARC-Segment-Number": number,
                            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return out


def _write(segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [record for page in batch.to_pylist() for record in page_records(page, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
    return run


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16384) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to
    ``path``, a new folder.

    Of rows with equal html the one with the smallest page_id (then url) is a
    response; the others are revisits that refer to it and carry no body. A
    null html is an empty payload. Null page_ids come last in that order.
    Repeated rows have a record each, of which one at most is the response.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", F.sha1(body).alias("digest"), F.octet_length(body).alias("size"), body.alias("payload"))
    order = [F.col("page_id").isNull().alias("unknown"), F.col("page_id"), F.col("url")]
    # Only one body for each distinct payload is shuffled; revisits need none.
    responses = (rows.groupBy("digest", "size").agg(F.min(F.struct(*order, "payload")).alias("first"))
                 .select("first.page_id", "first.url", "digest", "size", "first.payload",
                         F.lit(None).cast("long").alias("refers_to"), F.lit(0).cast("long").alias("copy")))
    lead = rows.groupBy("digest").agg(F.min(F.struct(*order)).alias("lead"))
    own = F.col("page_id").eqNullSafe(F.col("lead.page_id")) & F.col("url").eqNullSafe(F.col("lead.url"))
    revisits = (rows.groupBy("digest", "size", "page_id", "url").agg(F.count("*").alias("n")).join(lead, "digest")
                .withColumn("n", F.col("n") - own.cast("int")).where("n > 0")
                .select("page_id", "url", "digest", "size", F.lit(None).cast("binary").alias("payload"),
                        F.col("lead.page_id").alias("refers_to"), F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy")))
    (responses.union(revisits).mapInArrow(_write(segment_bytes), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", 20000).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(END, at)
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in data[at:end].decode().split("\r\n")[1:])}
        at = end + len(END) + int(fields["content-length"])
        yield fields, data[end + len(END) : at]


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
    for batch in batches:
        for content in batch.column(0):
            data = content.as_py()
            if data[:2] == b"\x1f\x8b":
                data = gzip.decompress(data)
            rows = []
            for fields, block in parse_records(data):
                number = fields.get("warc-segment-number")
                total = fields.get("warc-segment-total-length")
                rows.append({"record_id": fields.get("warc-segment-origin-id", fields["warc-record-id"]), "number": number and int(number),
                             "total": total and int(total), "block": block,
                             "fields": None if fields["warc-type"] == "continuation" else list(fields.items())})
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def _open_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("complete", pa.bool_())])
    for batch in batches:
        rows = []
        for record in batch.to_pylist():
            fields = dict(record["fields"] or ())
            number = lambda name: int(fields[name]) if name in fields else None
            row = {"page_id": number("page-id"), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
                   "refers_to": number("refers-to-page-id"), "payload_bytes": number("payload-length"),
                   "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "payload": None, "complete": True}
            if row["record_type"] != "revisit":
                head, _, body = record["block"].partition(END)
                payload = from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body
                whole = record["whole"] and payload is not None
                digest = base32_sha1(payload or b"")
                row |= {"complete": whole and digest == row["payload_digest"], "payload": payload,
                        "payload_bytes": len(payload or b""), "payload_digest": digest}
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``: one row per response or revisit.

    Segments are brought together by the record they continue, ordered by
    their number and joined; a revisit states its payload's length and digest,
    all others are measured. ``complete`` is false where a segment is missing,
    the total length differs, the chunked framing is broken or the digest is
    not the declared one; ``payload`` then has what could be decoded or null.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_read_records, "record_id string, number int, total long, fields map<string,string>, block binary")
    single = records.where("number is null").select("fields", "block", F.lit(True).alias("whole"))
    parts = (records.where("number is not null").groupBy("record_id")
             .agg(F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
                  F.first("fields", ignorenulls=True).alias("fields")))
    block = F.aggregate("parts.block", F.lit(b""), lambda joined, part: F.concat(joined, part))
    joined = parts.select("fields", block.alias("block"), "total", F.expr("parts.number = sequence(1, size(parts))").alias("follow"))
    joined = joined.select("fields", "block", F.coalesce(F.col("follow") & (F.octet_length("block") == F.col("total")), F.lit(False)).alias("whole"))
    return single.union(joined).mapInArrow(
        _open_payloads, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary, complete boolean")
