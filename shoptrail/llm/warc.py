"""Web pages as WARC 1.1 archives: one gzip member per record, revisit records for duplicates, and a URL index."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substr,
)

from shoptrail.llm.capture_index import CaptureIndex, url_key
from shoptrail.llm.frames import map_records
from shoptrail.llm.members import MemberReader, scan_members, write_members
from shoptrail.operators.joins import shuffle_partitions, skew_join
from shoptrail.workspace import Folder, materialize

CAPTURES = (
    "url_key string, page_id long, record_id string, record_type string, original_key string, original_record string, "
    "file string, offset long, length long"
)
RECORDS = "page_id long, url string, captured_at string, record_type string, refers_to long, payload binary"
_SCANNED = (
    "url string, page_id long, record_id string, record_type string, refers_to string, digest string, "
    "file string, offset long, length long"
)
_CAPTURE_TYPES = ("response", "resource", "conversion", "revisit")
_DEFAULT_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"


class WebArchive:
    """WARC files and their `CaptureIndex` under ``folder``. Set ``records`` to store the files at a separate path.

    Both paths must be accessible from all executors. Populate a new archive with either `write` or `index_files`.
    """

    def __init__(self, spark: SparkSession, folder: str, records: str | None = None):
        self._spark = spark
        self._records = Folder(spark, records or f"{folder}/records").uri()
        self.index = CaptureIndex(spark, f"{folder}/index", CAPTURES)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1_000,
        block_lines: int = 1_000,
    ) -> None:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as
        a response and the others as revisit records. Rows tied for that id are all responses; null ids sort lowest.
        A null html becomes an empty payload, and a null url is stored as ``about:blank`` under the empty key.
        Whitespace and non-ASCII characters in a url are percent-encoded. Duplicate rows each get a record, extra
        columns are ignored, and an empty table produces an empty index.
        """
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = coalesce("html", lit("")).cast("binary")
        df = pages.select(
            col("page_id").cast("long"),
            make_valid_utf8("url").alias("url"),
            url_key(col("url")).alias("url_key"),
            payload.alias("payload"),
            sha2(payload, 256).alias("content"),
        )
        originals = (
            df.filter(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url", "url_key")).alias("original"),
                count("*").alias("copies"),
            )
        )
        df = skew_join(
            df,
            materialize(originals.filter("copies > 1").drop("copies")),
            "content",
            "left",
        )
        captures = materialize(
            map_records(df, partial(_write_records, self._records, date), CAPTURES)
        )
        self.index.write(captures, block_lines)

    def index_files(self, block_lines: int = 1_000) -> None:
        """Recursively index existing ``.warc.gz`` files, such as crawler output, without modifying them.

        Records without content, such as requests, are skipped. A revisit is joined to its original by record id, or by
        payload digest if it references no id. URLs are indexed as they appear in the records. A file that is truncated,
        or not gzipped per record, fails the job. The index is empty if there are no files.
        """
        reader = self._spark.read.format("binaryFile").options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        files = reader.load(self._records).select(
            substr("path", lit(len(self._records) + 2)).alias("file")
        )
        scanned = map_records(files, partial(_scan_records, self._records), _SCANNED)
        scanned = materialize(scanned.withColumn("url_key", url_key(col("url"))))

        is_revisit = col("record_type") == "revisit"
        candidates = scanned.filter(~is_revisit).withColumn(
            "handle", explode(array("record_id", "digest"))
        )
        original = F.min(
            struct(
                col("record_id").alias("original_record"),
                col("url_key").alias("original_key"),
            )
        )
        originals = (
            candidates.groupBy("handle")
            .agg(original.alias("original"))
            .select("handle", "original.*")
        )
        revisits = scanned.filter(is_revisit).withColumn(
            "handle", coalesce("refers_to", "digest")
        )
        resolved_revisits = skew_join(
            revisits, materialize(originals), "handle", "left"
        )
        captures = resolved_revisits.unionByName(
            scanned.filter(~is_revisit), allowMissingColumns=True
        )
        self.index.write(
            materialize(captures.drop("handle", "url", "refers_to", "digest")),
            block_lines,
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the `RECORDS` for the index entries in ``captures``, using one range read per record.

        A revisit is resolved through the index and returns the original response's payload, with that record's page id
        as ``refers_to``. Payloads are returned as stored, without HTTP decoding. A missing payload or a digest
        mismatch fails the job.
        """
        location = struct("file", "offset", "length")
        captures = materialize(captures)
        matches = self.index.find_keys(
            captures.select(col("original_key").alias("url_key"))
        )
        originals = matches.groupBy(col("record_id").alias("original_record")).agg(
            F.min(location).alias("original")
        )
        is_revisit = col("record_type") == "revisit"
        revisits = skew_join(
            captures.filter(is_revisit),
            materialize(originals),
            "original_record",
            "left",
        )
        df = revisits.unionByName(
            captures.filter(~is_revisit), allowMissingColumns=True
        )
        partitioned = df.select(location.alias("place"), "original").repartitionByRange(
            shuffle_partitions(df), "place"
        )
        return map_records(
            partitioned.sortWithinPartitions("place"),
            partial(_read_records, self._records),
            RECORDS,
        )


def _write_records(folder: str, date: str, pages: Iterator[dict]) -> Iterator[dict]:
    return write_members(folder, ".warc.gz", (_record(page, date) for page in pages))


def _record(page: dict, date: str) -> tuple[bytes, dict]:
    """Build the WARC record and index entry for a page."""
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    entry = {
        "url_key": page["url_key"],
        "page_id": page["page_id"],
        "record_id": _record_id(page, page["content"], date),
        "record_type": "revisit" if is_revisit else "response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _HEADER_TERMINATOR + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _compute_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        entry |= {
            "original_key": original["url_key"],
            "original_record": _record_id(original, page["content"], date),
        }
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": entry["original_record"],
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    return (
        b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        entry,
    )


def _record_id(page: dict, content_hash: str, date: str) -> str:
    """Return a deterministic record id, so a task can reference a record written by another task."""
    name = f"{page['page_id']} {_target_uri(page['url'])} {content_hash} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=string.punctuation)


def _compute_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _matches_digest(payload: bytes, labelled_digest: str) -> bool:
    """Check a payload against its digest. WARC writers vary in hash algorithm and encoding (base16 or base32)."""
    algorithm, _, expected = labelled_digest.upper().partition(":")
    digest = hashlib.new(algorithm.replace("-", ""), payload).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def _scan_records(folder: str, files: Iterator[dict]) -> Iterator[dict]:
    for row in files:
        for prefix, size, location in scan_members(folder, row["file"]):
            header = prefix.partition(_HEADER_TERMINATOR)[0]
            fields = _parse_headers(header)
            trailer_size = (
                size
                - len(header + _HEADER_TERMINATOR)
                - int(fields.get("content-length", 0))
            )
            if not header.startswith(b"WARC/") or not 0 <= trailer_size <= len(
                _HEADER_TERMINATOR
            ):
                raise OSError(
                    f"the gzip member at {location} is not exactly one WARC record"
                )
            if fields["warc-type"] in _CAPTURE_TYPES:
                yield {
                    **location,
                    "url": _url(fields),
                    "page_id": _page_id(fields),
                    "record_id": fields["warc-record-id"],
                    "record_type": fields["warc-type"],
                    "refers_to": fields.get("warc-refers-to"),
                    "digest": fields.get("warc-payload-digest"),
                }


def _read_records(folder: str, captures: Iterator[dict]) -> Iterator[dict]:
    with closing(MemberReader(folder)) as reader:
        for capture in captures:
            (fields, payload), original = (
                _parse_record(reader.read(**capture["place"])),
                {},
            )
            if capture["original"]:
                original, payload = _parse_record(reader.read(**capture["original"]))
            is_orphan, digest = fields[
                "warc-type"
            ] == "revisit" and not original, fields.get("warc-payload-digest")
            if is_orphan or (digest and not _matches_digest(payload, digest)):
                raise OSError(
                    f"the payload of the record at {capture['place']} is missing or damaged"
                )
            yield {
                "page_id": _page_id(fields),
                "url": _url(fields),
                "captured_at": fields["warc-date"],
                "record_type": fields["warc-type"],
                "refers_to": _page_id(original),
                "payload": payload,
            }


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into header fields and payload: the HTTP body, or the whole block for a non-HTTP record."""
    header, _, remainder = record.partition(_HEADER_TERMINATOR)
    fields = _parse_headers(header)
    block = remainder[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding lines that start with whitespace."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _url(fields: dict[str, str]) -> str:
    """Return the target URI, stripping the angle brackets used by WARC 1.0."""
    uri = fields["warc-target-uri"]
    return uri[1:-1] if uri.startswith("<") and uri.endswith(">") else uri


def _page_id(fields: dict[str, str]) -> int | None:
    return int(fields["page-id"]) if "page-id" in fields else None
