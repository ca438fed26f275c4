import gzip
import hashlib
import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from shoptrail.llm.capture_index import url_key
from shoptrail.llm.members import write_members
from shoptrail.llm.warc import WebArchive
from tests.llm.corpus import TABLES, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, some containing text that mimics WARC record headers.
PAGES = [
    (1, "http://www.example.com/a", LARGE),
    (7, "https://blog.example.com/", LARGE),
    (7, "https://blog.example.com/", LARGE),
    (None, "http://example.org/no-id", LARGE),
    (2, "http://example.org/s", SMALL),
    (3, "http://example.org/s", SMALL),
    (4, None, None),
    (
        5,
        "http://example-shop.com/ü b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n" * 100_000,
    ),
    (6, "http://example.com:8080/" + "p" * 5_000, ""),
    *[
        (100 + number, "http://hot.example.net/", f"visit {number}")
        for number in range(40)
    ],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WebArchive(spark, str(folder))
    pages = with_conflicting_columns(
        make_df(spark, PAGES, TABLES["pages"]),
        "payload",
        "content",
        "original",
        "url_key",
    )
    archive.write(
        pages, datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc), block_lines=2
    )
    return archive


def page_ids(captures):
    return sorted(row.page_id for row in captures.collect())


def test_round_trip_preserves_all_pages(spark, archive):
    records = archive.read(
        archive.index.find_urls(make_df(spark, PAGES, TABLES["pages"]))
    )
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 7) if page_id in (1, None) else ("response", None)),
        )
        for page_id, _, html in PAGES
    ]
    assert collect_sorted_rows(
        records.select("page_id", "payload", "record_type", "refers_to")
    ) == sort_rows(expected)


def test_reading_only_a_revisit_resolves_original_response(spark, archive):
    captures = archive.index.find_urls(
        make_df(spark, [("HTTPS://Example.com:443/a#top",)], "url string")
    )
    (record,) = archive.read(captures).collect()
    assert tuple(record) == (
        1,
        "http://www.example.com/a",
        "2024-01-02T03:04:05Z",
        "revisit",
        7,
        LARGE.encode(),
    )


def test_index_lookups_handle_multiple_blocks_domains_and_misses(spark, archive):
    urls = make_df(
        spark,
        zip(["hot.example.net", "http://hot.example.net/", "http://zzz.zz/", "a.b"]),
        "url string",
    )
    assert page_ids(archive.index.find_urls(urls)) == [*range(100, 140)]
    domains = make_df(
        spark, [("example.com",), ("blog.example.com",), (None,)], "domain string"
    )
    assert set(page_ids(archive.index.find_domains(domains))) == {1, 6, 7}


def test_writes_standard_warc_and_sparse_sorted_block_directory(archive, folder):
    record_count = 0
    for path in (folder / "records").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.rstrip().split(b": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert version == b"WARC/1.1\r\n" and {
                    b"WARC-Type",
                    b"WARC-Date",
                    b"WARC-Record-ID",
                } <= set(headers)
                assert stream.read(int(headers[b"Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
                record_count += 1
    assert record_count == len(PAGES)
    parts = [
        json.loads(gzip.decompress(path.read_bytes()))
        for path in folder.glob("index/blocks/*.directory.gz")
    ]
    keys = sum(
        sorted(
            [block[bound] for block in part for bound in ("first", "last")]
            for part in parts
        ),
        [],
    )
    assert keys == sorted(keys) and sum(map(len, parts)) < 0.6 * len(PAGES)
    assert sum(any("hot" in block["first"] for block in part) for part in parts) > 2


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "http://WWW.Shop.Example.com:80/Cart?b=2&a=1#x",
            "com,example,shop)/cart?a=1&b=2",
        ),
        ("https://user@example.com:80", "com,example:80)/"),
        ("example.com.?q", "com,example)/?q"),
        ("http://[::1]:81/x", "[::1]:81)/x"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(spark, url, key):
    assert (
        make_df(spark, [(url,)], "url string").select(url_key(col("url"))).first()[0]
        == key
    )


def test_write_members_is_idempotent_on_task_retry(tmp_path):
    attempts = [
        list(write_members(str(tmp_path), ".gz", iter([(b"one", {}), (b"two", {})])))
        for _ in range(2)
    ]
    assert attempts[0] == attempts[1] and len(list(tmp_path.iterdir())) == 1


def test_revisit_with_missing_response_raises(spark, archive):
    captures = archive.index.find_urls(
        make_df(spark, [("example.com/a",)], "url string")
    )
    with pytest.raises(PythonException, match="missing or damaged"):
        archive.read(captures.withColumn("original_key", lit("gone"))).collect()


def test_rebuilds_index_from_warc_files(spark, archive, folder, store):
    rebuilt = WebArchive(spark, store, records=f"{folder}/records")
    rebuilt.index_files(block_lines=3)
    domains = make_df(
        spark, zip(["example.com", "example.org", "example.net"]), "domain string"
    )
    captures = collect_sorted_rows(rebuilt.index.find_domains(domains))
    assert (
        captures == collect_sorted_rows(archive.index.find_domains(domains))
        and len(captures) > 40
    )


def make_warc_record(record_type, record_id, block, *extra_headers):
    """Build a synthetic WARC 1.0 record formatted like a third-party writer's output."""
    base_headers = [
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:x:{record_id}>",
        f"WARC-Target-URI: <http://a.example/{record_id}>",
    ]
    header_lines = [
        "WARC/1.0",
        *base_headers,
        "WARC-Date:\r\n\t2020-01-01T00:00:00Z",
        *extra_headers,
        f"CONTENT-LENGTH: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path, store):
    body = random.Random(0).randbytes(3 << 20)
    content_type = "Content-Type: application/http;msgtype=response"
    digest = f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(body).hexdigest()}"
    files = {
        "a.warc.gz": [
            make_warc_record("warcinfo", 0, b"software: none"),
            make_warc_record("request", 1, b"GET / HTTP/1.1\r\n\r\n"),
            make_warc_record(
                "response", 2, b"HTTP/1.1 200 OK\r\n\r\n" + body, content_type, digest
            ),
            make_warc_record("resource", 3, b"two\r\n\r\nparts"),
        ],
        "later day/b.warc.gz": [
            make_warc_record("revisit", 4, b"", digest),
            make_warc_record("revisit", 5, b"", "WARC-Refers-To: <urn:x:3>"),
        ],
        "empty.warc.gz": [],
        "other.gz": [b"no archive"],
    }
    (tmp_path / "crawl/later day").mkdir(parents=True)
    for name, records in files.items():
        (tmp_path / "crawl" / name).write_bytes(b"".join(map(gzip.compress, records)))
    archive = WebArchive(spark, store, records=f"file://{tmp_path}/crawl/")
    archive.index_files()
    records = archive.read(
        archive.index.find_domains(make_df(spark, [("a.example",)], "domain string"))
    ).collect()
    payloads = {2: body, 3: b"two\r\n\r\nparts", 4: body, 5: b"two\r\n\r\nparts"}
    assert sorted((row.url, row.captured_at, row.payload) for row in records) == [
        (f"http://a.example/{record_id}", "2020-01-01T00:00:00Z", payload)
        for record_id, payload in payloads.items()
    ]


@pytest.mark.parametrize(
    ("copies", "end", "problem"), [(1, -9, "ends inside"), (2, None, "not exactly one")]
)
def test_rejects_files_incompatible_with_range_reads(
    spark, tmp_path, store, copies, end, problem
):
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", 1, b"text") * copies)[:end]
    )
    with pytest.raises(PythonException, match=problem):
        WebArchive(spark, store, records=str(tmp_path)).index_files()


def test_folder_without_warc_files_produces_empty_index(spark, tmp_path, store):
    archive = WebArchive(spark, store, records=str(tmp_path))
    archive.index_files()
    assert (
        archive.index.find_urls(make_df(spark, PAGES, TABLES["pages"])).collect() == []
    )


def test_empty_table_produces_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, f"file://{tmp_path}")
    archive.write(make_df(spark, [], TABLES["pages"]))
    assert (
        archive.read(
            archive.index.find_urls(make_df(spark, PAGES, TABLES["pages"]))
        ).collect()
        == []
    )
