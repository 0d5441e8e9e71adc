"""Web archives (WARC 1.1): writing pages as records, and reading archives back.

Payloads travel in HTTP responses with chunked transfer framing, and long ones are segmented:
a first record and continuation records that name it. Archives are written and read by Spark's
text source, so any store that Spark reaches will do: the end of a record separates lines in
writing, and the version line that begins one in reading.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.llm.text import tidy

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
CHUNK = 32 * 1024
SEGMENT = 64 * 1024
#: Where a payload would look like the start of a record, a chunk ends within these letters.
LOOKALIKE = re.compile(rb"WA(?=RC/)")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame(payload: bytes, chunk: int = CHUNK) -> bytes:
    """Chunked transfer framing in which no record start can appear."""
    cuts = sorted({*range(0, len(payload), chunk), *(m.end() for m in LOOKALIKE.finditer(payload)), len(payload)})
    parts = [payload[a:b] for a, b in zip(cuts, cuts[1:])]
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"


def unframe(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("chunk length does not match its data")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def records(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, segment: int) -> Iterator[bytes]:
    """The record of a page, without its version line and end, and its continuations."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    address = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    shared = [f"WARC-Target-URI: {address}", "WARC-Date: 2000-01-01T00:00:00Z"]
    about = [f"WARC-Payload-Digest: sha1:{digest}", *([] if page_id is None else [f"WARC-Page: {page_id}"])]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to is not None:
        about += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To-Page: {refers_to}", f"WARC-Payload-Length: {len(payload)}"]
        blocks = [head]
    else:
        body = head + frame(payload)
        blocks = [body[k : k + segment] for k in range(0, len(body), segment)]
    for number, block in enumerate(blocks, 1):
        if number == 1:
            fields = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}", *shared, *about, "Content-Type: application/http; msgtype=response"]
        else:
            fields = ["WARC-Type: continuation", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", *shared, f"WARC-Segment-Origin-ID: {name}"]
        if len(blocks) > 1:
            fields.append(f"WARC-Segment-Number: {number}")
        if number == len(blocks) > 1:
            fields.append(f"WARC-Segment-Total-Length: {sum(map(len, blocks))}")
        yield "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode() + block


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit: int = 0, segment: int = SEGMENT
) -> None:
    """Write one record per page (and its continuations) to compressed archives under ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    id is a response and the others revisit it. A NULL payload counts as empty. Pages that repeat
    an id are told apart by their payload; equal ones have a record each, like the first.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sum"))
    sums = rows.where((F.length("payload") >= least_revisit) & F.col("id").isNotNull()).select("id", "sum")
    first = sums.groupBy("sum").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last"))
    revisits = sums.join(first.select("sum", "first"), "sum").where("id > first").select("id", "sum", "first").distinct()
    dealt = rows.join(revisits, ["id", "sum"], "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                found = [VERSION.encode() + x for x in records(row[0], row[1], row[2], payload_digest(row[2]), row[3], segment)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    text = dealt.select("id", "url", "payload", "first").mapInArrow(tidy(run), "record binary")
    text.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def header(head: bytes) -> dict[str, str]:
    """Header fields of a record by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if ":" in x)}


def parse(record: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Header, its fields, and block of a record; a short block is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = header(head)
    size = int(fields.get("content-length", -1))
    if size < 0 or len(block) < size:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off or has no length")
    return head, fields, block[:size]


RESULT = "page string, url string, record_type string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def finish(fields: dict[str, str], block: bytes) -> tuple:
    """A result row from the first record's fields and the whole block, checked by its digest."""
    head, _, body = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    common = [fields.get("warc-page"), fields.get("warc-target-uri"), kind]
    if kind == "revisit":
        return (*common, digest, fields.get("warc-refers-to-page"), int(fields.get("warc-payload-length", 0)), None)
    payload = unframe(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body
    found = payload_digest(payload)
    if digest and digest != found:
        raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    return (*common, found, None, len(payload), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the archives under ``path``.

    Segmented records are put together by the record they continue, in order of their segment
    numbers. A missing segment, a wrong total length, chunk length or digest fails the job.
    """
    text = spark.read.option("lineSep", VERSION).text(path).where("value <> ''").select(F.col("value").cast("binary").alias("record"))
    first_lines = F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1)
    segmented = first_lines.rlike(r"(?i)(^|\r\n)[ \t]*WARC-Segment-Number[ \t]*:")
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RESULT.split(", ")]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types, strict=True)], names)

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = (parse(x.as_py())[1:] for x in batch.column(0))
            if found := [finish(*x) for x in parsed if x[0].get("warc-type") in ("response", "revisit")]:
                yield rows(found)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.column(0):
                head, fields, block = parse(record.as_py())
                origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
                columns = [[origin], [int(fields["warc-segment-number"])], [head], [block]]
                kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["origin", "number", "head", "block"])

    def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in batch.column(0).to_pylist():
                blocks = [x["block"] for x in segments]
                if [x["number"] for x in segments] != list(range(1, len(segments) + 1)):
                    raise ValueError("a segment is missing or repeated")
                total = header(segments[-1]["head"]).get("warc-segment-total-length")
                if total is None or int(total) != sum(map(len, blocks)):
                    raise ValueError("segments do not add up to the total length")
                yield rows([finish(header(segments[0]["head"]), b"".join(blocks))])

    parts = text.where(segmented).mapInArrow(tidy(split), "origin string, number int, head binary, block binary")
    joined = parts.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("number", "head", "block"))).alias("segments"))
    return text.where(~segmented).mapInArrow(tidy(whole), RESULT).unionByName(joined.select("segments").mapInArrow(tidy(together), RESULT))
