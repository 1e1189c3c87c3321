"""Web archives (WARC 1.1) in which equal payloads are stored once.

Writing groups page headers by payload digest: the page with the smallest id
keeps its response, every other page with that payload becomes a revisit
record that refers to it. Spark's text writer stores the records, so archives
land on any file system and a lost task leaves no half-written archive; each
file is one gzip stream of records. Reading follows the records' own lengths,
so nothing in a payload can be taken for a record.
"""

import base64
import datetime
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
LINE, RECORD_END = "\r\n", "\r\n\r\n"
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Digits of base 32 as Spark's conv() writes them, and as digests do (RFC 4648).
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORDS = ("page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
           "refers_to bigint, payload string")


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: five hex digits make four."""
    digest = F.sha1(data.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _record(date: str) -> Column:
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    reference = lambda page: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{LINE}{name}: "), value)
    return F.concat(
        F.lit(VERSION), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", reference("page")), field("WARC-Date", F.lit(date)),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", reference("original")), field("WARC-Profile", F.lit(REVISIT_PROFILE))))
        .otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit(RECORD_END), http, body)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime.datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record for each row of ``pages`` into a new folder ``path``.

    Payloads under ``least_bytes`` are always stored in full. A null payload
    is empty; a null URL is left out; a page without an id keeps its own
    response. Rows that repeat the smallest id of a payload are all responses.
    """
    date = (date or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"),
                        sha1_base32(payload).alias("digest"))
    headers = rows.where(F.octet_length("payload") >= least_bytes).select("page", "digest")
    originals = headers.groupBy("digest").agg(F.min("page").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = headers.join(originals, "digest").where("page <> original").select("page", "digest", "original").distinct()
    (rows.join(revisits, ["page", "digest"], "left").select(_record(date).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _records(packed: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields and content of each record, unpacked piece by piece."""
    unpack, held = zlib.decompressobj(wbits=31), bytearray()

    def more() -> bool:
        nonlocal packed
        piece = unpack.decompress(packed, 1 << 20)
        packed = unpack.unconsumed_tail
        held.extend(piece)
        return bool(piece)

    searched = 0
    while True:
        end = held.find(b"\r\n\r\n", searched)
        if end < 0:
            searched = max(0, len(held) - 3)
            if more():
                continue
            if held.strip():
                raise ValueError("the archive ends within a record's header")
            return
        first, *lines = held[:end].decode().split(LINE)
        if first != VERSION:
            raise ValueError(f"a record starts with {first[:40]!r}")
        fields = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(fields["Content-Length"])
        while len(held) < stop + 4:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(held[end + 4:stop])
        del held[:stop + 4]
        searched = 0


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def _parse(with_payload: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.string())])

    def run(batches):
        for batch in batches:
            for packed in batch.column(0):
                rows, held = [], 0
                for fields, content in _records(packed.as_py()):
                    head, _, payload = content.partition(b"\r\n\r\n")
                    stored = fields["WARC-Type"] == "response"
                    length = int(head.decode().rsplit("Content-Length: ", 1)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if stored and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its header")
                    rows.append({"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                                 "record_type": fields["WARC-Type"], "payload_digest": digest, "payload_bytes": length,
                                 "refers_to": _page(fields.get("WARC-Refers-To")),
                                 "payload": payload.decode() if stored and with_payload else None})
                    held += len(payload) if with_payload else 0
                    if len(rows) >= 5000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``, one row each.

    Lengths and digests of stored payloads are checked. A revisit has the
    length and digest of the payload it refers to, and a null ``payload``.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse(with_payload), RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload of the response that it refers to."""
    originals = (records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest",
                                                                  F.col("payload").alias("original"))
                 .dropDuplicates(["refers_to", "payload_digest"]))
    return (records.join(originals, ["refers_to", "payload_digest"], "left")
            .withColumn("payload", F.coalesce("payload", "original")).select(*records.columns))
