"""A two-level index of web captures by URL.

Captures are sorted by a key that starts with the reversed host, so that a domain's pages are contiguous, and written as
gzipped blocks of JSON lines. A sparse block index stores only the first and last key and the byte range of each block.
A lookup binary-searches the block index, reads only the candidate blocks, and binary-searches those.

The index is range-partitioned by key into a configurable number of partitions, each with its own block index, so that
no task needs more than one partition and the captures of a hot URL are spread across many.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
)

from shoptrail.llm.frames import map_records
from shoptrail.llm.members import MemberReader, write_members
from shoptrail.operators.joins import shuffle_partitions
from shoptrail.workspace import Folder

_PARTITION_SCHEMA = "first string, last string, file string, offset long, length long"
# Capture groups: scheme, user, host, port, path and query.
_URL_PATTERN = r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?([^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)(:[0-9]*)?([^?#]*)\??([^#]*)"
_DEFAULT_PORTS = ("http:80", "https:443")
# Partition boundary keys are sent to every task, so limit their length. Truncation preserves sort order.
_ROUTING_CHARS = 200
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column) -> Column:
    """The sort key of a URL, such as ``com,example,shop)/cart?a=1&b=2``; empty for null.

    It is lower-cased, has its parameters in order, and lacks the scheme, user, ``www.``, default port and fragment.
    """
    normalized = lower(trim(make_valid_utf8(url)))
    scheme, _, host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 7)
    )
    key = concat(
        _reverse_host(host),
        when(concat(scheme, port).isin(*_DEFAULT_PORTS), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )
    return coalesce(key, lit(""))


def _reverse_host(host: Column) -> Column:
    return array_join(
        reverse(split(regexp_replace(host, r"^www\.|\.$", ""), r"\.")), ","
    )


class CaptureIndex:
    """A capture index stored in ``folder``. Entries follow ``schema``, which must include ``url_key``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, folder).uri()
        self._schema = schema

    def write(
        self, captures: DataFrame, block_lines: int = 1_000, parts: int | None = None
    ) -> None:
        """Index ``captures`` into at most ``parts`` partitions (default: the number of shuffle partitions)."""
        entries = captures.select("url_key", to_json(struct("*")).alias("entry"))
        partitioned = entries.repartitionByRange(
            parts or shuffle_partitions(captures), "url_key", "entry"
        )
        write_fn = partial(_write_partition, f"{self._folder}/blocks", block_lines)
        map_records(
            partitioned.sortWithinPartitions("url_key", "entry"),
            write_fn,
            _PARTITION_SCHEMA,
        ).write.parquet(f"{self._folder}/parts")

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Look up captures by the key of each ``url``, returning each match once."""
        return self.find_keys(urls.select(url_key(col("url")).alias("url_key")))

    def find_keys(self, keys: DataFrame) -> DataFrame:
        """Look up captures by ``url_key``, returning each match once."""
        return self._find(
            keys.select(col("url_key").alias("low"), col("url_key").alias("high"))
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Look up captures by ``domain``, including subdomains, returning each match once."""
        host = _reverse_host(lower(trim("domain")))
        prefixes = domains.select(
            explode(array(*[concat(host, lit(sep)) for sep in "),:"])).alias("low")
        )
        return self._find(
            prefixes.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
        ).distinct()

    def _find(self, key_ranges: DataFrame) -> DataFrame:
        part_rows = (
            self._spark.read.schema(_PARTITION_SCHEMA)
            .parquet(f"{self._folder}/parts")
            .collect()
        )
        parts = [part.asDict() for part in sorted(part_rows)]
        distinct_ranges = key_ranges.dropna().distinct()
        routed = map_records(
            distinct_ranges,
            partial(_route_key_ranges, parts),
            "part int, low string, high string",
        )
        partitioned = routed.repartitionById(
            max(len(parts), 1), "part"
        ).sortWithinPartitions("part", "low")
        entries = map_records(
            partitioned,
            partial(_scan_key_ranges, f"{self._folder}/blocks", parts),
            "entry string",
        )
        return entries.select(inline(array(from_json("entry", self._schema))))


def _write_partition(
    folder: str, block_lines: int, entries: Iterator[dict]
) -> Iterator[dict]:
    def iter_blocks() -> Iterator[tuple[bytes, dict]]:
        while block := list(islice(entries, block_lines)):
            content = "".join(f"{entry['entry']}\n" for entry in block)
            yield content.encode(), {
                "first": block[0]["url_key"],
                "last": block[-1]["url_key"],
            }

    if block_index := list(write_members(folder, ".blocks.gz", iter_blocks())):
        bounds = {
            "first": block_index[0]["first"][:_ROUTING_CHARS],
            "last": block_index[-1]["last"][:_ROUTING_CHARS],
        }
        yield from write_members(
            folder, ".directory.gz", iter([(json.dumps(block_index).encode(), bounds)])
        )


def _find_overlapping_spans(spans: list[dict], low: str, high: str) -> range:
    """Return the indices of the sorted partitions or blocks whose key range overlaps ``[low, high]``."""
    return range(
        bisect_left(spans, low, key=itemgetter("last")),
        bisect_right(spans, high, key=itemgetter("first")),
    )


def _route_key_ranges(parts: list[dict], key_ranges: Iterator[dict]) -> Iterator[dict]:
    for key_range in key_ranges:
        for part_id in _find_overlapping_spans(
            parts, key_range["low"][:_ROUTING_CHARS], key_range["high"][:_ROUTING_CHARS]
        ):
            yield {**key_range, "part": part_id}


def _scan_key_ranges(
    folder: str, parts: list[dict], key_ranges: Iterator[dict]
) -> Iterator[dict]:
    """Yield matching entries. The ranges are sorted, so caching one block index and one block avoids repeated reads."""
    get_byte_range = itemgetter("file", "offset", "length")
    part = block = None
    with closing(MemberReader(folder)) as reader:
        for key_range in key_ranges:
            if part is not parts[key_range["part"]]:
                part = parts[key_range["part"]]
                block_index = json.loads(reader.read(*get_byte_range(part)))
            for block_id in _find_overlapping_spans(
                block_index, key_range["low"], key_range["high"]
            ):
                if block is not block_index[block_id]:
                    block = block_index[block_id]
                    lines = reader.read(*get_byte_range(block)).splitlines()
                    keys = [json.loads(line)["url_key"] for line in lines]
                for line in lines[
                    bisect_left(keys, key_range["low"]) : bisect_right(
                        keys, key_range["high"]
                    )
                ]:
                    yield {"entry": line}
