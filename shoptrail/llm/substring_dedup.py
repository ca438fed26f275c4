"""Cross-document substring deduplication using prefix doubling.

Only the first level scans every window. At each later level, a window is identified by the hashes of its two halves
(Karp, Miller and Rosenberg, 1972) and is a candidate only if both halves also occur in another document. Later
levels therefore never read the text.

A shard is one chunk of documents. At each level it deduplicates its windows locally, packs their probe records into
one row (a packet) per hash bucket, and receives the records whose keys matched. This limits skew: even a passage
found in a third of the corpus reaches its bucket at most twice per shard, and the bucket processes those records as
a stream. Each shard's state is passed through the shuffle in a separate row with a negative bucket id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    octet_length,
    zeroifnull,
)

from shoptrail.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    distinct,
    factorize,
    is_first_occurrence,
    flatten_bytes,
    merge_spans,
    hash_pair,
    concat_ranges,
    is_run_start,
    find_segment_ids,
)
from shoptrail.llm.frames import (
    DOC_KEY,
    MAX_ID,
    annotate,
    join_on_doc_key,
    doc_key_columns,
    map_chunks,
)
from shoptrail.llm.tokens import SPANS_TYPE, Tokens, from_spans, to_spans
from shoptrail.operators.joins import shuffle_partitions
from shoptrail.workspace import IterationState, materialize

_PACKET_SCHEMA = "bucket long, shard long, records binary, documents binary"
_RESULT_SCHEMA = f"rank_id long, text_hash long, spans {SPANS_TYPE}"
# Keys only need to be unique within a fixed-size bucket. A short-key collision just keeps an extra candidate.
_CANDIDATE_DTYPE = np.dtype([("key_low", "<u4"), ("key_high", "<u2"), ("place", "<u4")])
_MATCH_DTYPE = np.dtype(
    [("key_low", "<u4"), ("key_high", "<u4"), ("place", "<u4"), ("earliest_id", "<i8")]
)
_DUPLICATE_RUN_DTYPE = np.dtype(
    [("place", "<i4"), ("original", "<i4"), ("windows", "<i4")]
)
_DOCUMENT_DTYPE = np.dtype([("rank_id", "<i8"), ("text_hash", "<i8"), ("words", "<i8")])
_TEXT_BYTES_PER_BUCKET = 8 << 20
# Buckets are hash-partitioned, so several are needed per partition to balance the load.
_BUCKETS_PER_PARTITION = 4
# New records a bucket buffers before flushing matches. Only buckets with a hot key exceed this.
_RECORDS_PER_ROUND = 2 << 20


def remove_repeated_passages(
    docs: DataFrame, window_length: int = 50, first_length: int = 16
) -> DataFrame:
    """Remove every sequence of ``window_length`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Doubling starts at ``first_length`` and
    stops when no candidates remain or at ``window_length``, since windows of that length cover any longer duplicate.
    Adds ``spans`` (merged ranges of removed words), ``n_words``, ``n_removed`` and ``kept_text``. Windows are
    compared by hash, with a false positive rate of about one in 10^13 last-level candidates.

    Null or empty text has no words and gets an empty ``kept_text``. Rows with the same id are never deduplicated
    against each other. See `frames` for how null ids, extra columns and empty input are handled.
    """
    state = IterationState(docs.sparkSession)
    *_, (level, packets) = _levels(
        docs, state, min(first_length, window_length), window_length
    )
    spans = packets.groupBy("shard").applyInArrow(
        lambda rows: _find_duplicate_spans(level, rows), _RESULT_SCHEMA
    )
    spans, _ = state.save(spans)
    docs_with_spans = join_on_doc_key(docs, spans).withColumn(
        "spans", coalesce("spans", array())
    )
    return annotate(
        docs_with_spans,
        _remove_spans,
        "n_words long, n_removed long, kept_text string",
        "text",
        "spans",
    )


def find_longest_shared_windows(docs: DataFrame, first_length: int = 16) -> DataFrame:
    """Add ``shared_length``, the longest tested window length shared with a document of another id, or 0 if none.

    Lengths start at ``first_length`` and double until no candidates remain. See `frames` for edge-case handling.
    """

    def find_shared_lengths(level: _DoublingLevel, packets: DataFrame) -> DataFrame:
        schema = "rank_id long, text_hash long, shared_length long"
        return materialize(
            packets.groupBy("shard").applyInArrow(
                lambda rows: _find_docs_with_shared_windows(level, rows), schema
            )
        )

    level_results = [
        find_shared_lengths(*level)
        for level in _levels(
            docs, IterationState(docs.sparkSession), first_length, math.inf
        )
    ]
    max_lengths = (
        reduce(DataFrame.union, level_results)
        .groupBy(*DOC_KEY)
        .agg(F.max("shared_length").alias("shared_length"))
    )
    return join_on_doc_key(docs, max_lengths).withColumn(
        "shared_length", zeroifnull("shared_length")
    )


@dataclass(frozen=True)
class _DoublingLevel:
    length: int
    last_length: float
    buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.last_length

    @property
    def record(self) -> np.dtype:
        return _MATCH_DTYPE if self.is_last else _CANDIDATE_DTYPE

    def doubled(self) -> _DoublingLevel:
        """Return the next level. Length is capped at ``last_length``, so the last level's window halves may overlap."""
        return replace(self, length=min(2 * self.length, self.last_length))


def _levels(
    docs: DataFrame, state: IterationState, first_length: int, last_length: float
) -> Iterator[tuple[_DoublingLevel, DataFrame]]:
    """Yield each level with its packets of matched windows. The packets are valid only until the iterator advances."""
    if first_length < 1:
        raise ValueError("a window needs at least one word")
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET,
        _BUCKETS_PER_PARTITION * shuffle_partitions(docs),
    )
    level = _DoublingLevel(first_length, last_length, num_buckets)
    # Sort so that task retries produce the same shards and a window's first occurrence in a shard has the smallest id.
    sorted_docs = docs.select(*doc_key_columns(), "text").sortWithinPartitions(*DOC_KEY)
    probes = map_chunks(
        sorted_docs, partial(_build_initial_probes, level), _PACKET_SCHEMA
    )
    while True:
        packets, num_match_packets = state.save(
            _match_probes(level, probes), count_if(col("bucket") >= 0)
        )
        yield level, packets
        if level.is_last or not num_match_packets:
            return
        level, probes = level.doubled(), _extend_matches(level, packets)


def _match_probes(level: _DoublingLevel, probes: DataFrame) -> DataFrame:
    def match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filter_duplicate_keys(level, batches)

    return probes.groupBy("bucket").applyInArrow(match_bucket, _PACKET_SCHEMA)


def _extend_matches(level: _DoublingLevel, packets: DataFrame) -> DataFrame:
    return packets.groupBy("shard").applyInArrow(
        lambda rows: _build_next_probes(level, rows), _PACKET_SCHEMA
    )


def _build_initial_probes(
    level: _DoublingLevel, chunks: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    half_length = (level.length + 1) // 2
    for chunk_index, chunk in enumerate(chunks):
        words = Tokens(chunk["text"])
        documents = np.rec.fromarrays(
            [chunk["rank_id"], chunk["text_hash"], words.counts], dtype=_DOCUMENT_DTYPE
        )
        positions = words.window_starts(level.length)
        half_hashes = words.window_hashes(half_length)
        shard_id = TaskContext.get().partitionId() << 32 | chunk_index
        yield _build_probes(
            level,
            shard_id,
            documents,
            positions,
            half_hashes[positions],
            half_hashes[positions + level.length - half_length],
        ).columns


def _build_next_probes(level: _DoublingLevel, rows: pa.Table) -> pa.Table:
    shard = _ShardMatches(level, rows)
    next_level = level.doubled()
    step = next_level.length - level.length
    hashes = hash_pair(_extract_keys(shard.records), shard.buckets.astype(np.uint64))
    positions = shard.places[
        shard.places + next_level.length <= shard.bounds[shard.owners + 1]
    ]
    positions = positions[shard.record_at[positions + step] >= 0]
    left_hashes = hashes[shard.record_at[positions]]
    right_hashes = hashes[shard.record_at[positions + step]]
    return pa.table(
        _build_probes(
            next_level,
            rows["shard"][0].as_py(),
            shard.documents,
            positions,
            left_hashes,
            right_hashes,
        )
    )


def _build_probes(
    level: _DoublingLevel,
    shard_id: int,
    documents: np.ndarray,
    positions: np.ndarray,
    left_hashes: np.ndarray,
    right_hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build probe packets for the windows at ``positions`` from the hashes of their left and right halves."""
    keys = hash_pair(left_hashes, right_hashes)
    rank_ids = documents["rank_id"][
        find_segment_ids(sizes_to_offsets(documents["words"]), positions)
    ]
    codes, _ = factorize(keys)
    is_first = is_first_occurrence(codes)
    first_indices = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    original_indices = first_indices[codes[duplicate_indices]]
    # Emit a window twice if two documents in this shard share it, so its bucket detects it as a duplicate.
    probe_indices = np.append(
        first_indices,
        distinct(
            original_indices[rank_ids[original_indices] != rank_ids[duplicate_indices]]
        ),
    )
    bucket_ids = (
        hash_pair(~right_hashes[probe_indices], left_hashes[probe_indices])
        % level.buckets
    ).astype(np.int64)
    bucket_ids, probe_indices = np.divmod(
        np.sort(bucket_ids << 32 | probe_indices), 1 << 32
    )

    records = np.empty(len(probe_indices), level.record)
    records["key_low"], records["key_high"], records["place"] = (
        keys[probe_indices],
        keys[probe_indices] >> 32,
        positions[probe_indices],
    )
    if level.is_last:
        records["earliest_id"] = rank_ids[probe_indices]
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
    payload = (
        records.tobytes()
        + _find_duplicate_runs(
            positions[duplicate_indices], positions[original_indices]
        ).tobytes()
    )
    offsets = np.append(
        bucket_starts * records.itemsize, [records.nbytes, len(payload)]
    )
    packets = {
        "bucket": np.append(bucket_ids[bucket_starts], -1 - shard_id),
        "shard": np.full(len(bucket_starts) + 1, shard_id),
        "records": build_binary_array(payload, offsets).cast(pa.binary()),
        "documents": pa.concat_arrays(
            [pa.nulls(len(bucket_starts), pa.binary()), pa.array([documents.tobytes()])]
        ),
    }
    return pa.record_batch(packets)


def _find_duplicate_runs(
    positions: np.ndarray, original_positions: np.ndarray
) -> np.ndarray:
    """Run-length encode a shard's duplicate windows. Within a run, duplicate and original positions are consecutive."""
    run_starts = np.flatnonzero(
        is_run_start(positions - np.arange(len(positions)))
        | is_run_start(positions - original_positions)
    )
    return np.rec.fromarrays(
        [
            positions[run_starts],
            original_positions[run_starts],
            np.diff(run_starts, append=len(positions)),
        ],
        dtype=_DUPLICATE_RUN_DTYPE,
    )


def _filter_duplicate_keys(
    level: _DoublingLevel,
    batches: Iterator[pa.RecordBatch],
    per_round: int = _RECORDS_PER_ROUND,
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's packets, keeping only records whose key occurs more than once. Shard state passes through."""
    first_batch = next(batches)
    if first_batch["bucket"][0].as_py() < 0:
        yield from chain([first_batch], batches)
        return
    bucket = _BucketState(level, first_batch["bucket"][0].as_py(), first_batch.schema)
    for batch in chain([first_batch], batches):
        if bucket.new_records >= per_round:
            yield bucket.answers(final=False)
        bucket.add(batch)
    yield bucket.answers(final=True)


class _BucketState:
    """Buffer for a bucket's pending records.

    A record is pending while its key is unmatched or, at the last level, while it has the smallest id seen for its
    key. Memory therefore scales with the number of distinct keys rather than the number of documents sharing them.
    """

    def __init__(self, level: _DoublingLevel, bucket_id: int, schema: pa.Schema):
        self._level = level
        self._number = bucket_id
        self._schema = schema
        self._waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.new_records = 0

    def add(self, packets: pa.RecordBatch) -> None:
        records, offsets = _unpack_records(
            pa.chunked_array([packets["records"]]), self._level.record
        )
        shard_ids = np.repeat(packets["shard"].to_numpy(), np.diff(offsets))
        self._waiting.append(
            (records.view(np.uint8), shard_ids, np.zeros(len(records), bool))
        )
        self.new_records += len(records)

    def answers(self, final: bool) -> pa.RecordBatch:
        """Flush duplicate records that are no longer pending as packets. If ``final``, flush all duplicates."""
        payload, shard_ids, is_duplicate = map(np.concatenate, zip(*self._waiting))
        records = payload.view(self._level.record)
        codes, keys = factorize(_extract_keys(records))
        is_duplicate |= np.bincount(codes)[codes] > 1
        if self._level.is_last:
            rank_ids = records["earliest_id"].copy()
            min_ids = np.full(len(keys), MAX_ID)
            np.minimum.at(min_ids, codes, rank_ids)
            records["earliest_id"] = min_ids[codes]
            is_pending = rank_ids == min_ids[codes]
        else:
            is_pending = ~is_duplicate
        retain_indices = np.flatnonzero(is_pending & (not final))
        flush_indices = np.flatnonzero(is_duplicate & (~is_pending | final))
        self._waiting, self.new_records = [
            (
                records.take(retain_indices).view(np.uint8),
                shard_ids[retain_indices],
                is_duplicate[retain_indices],
            )
        ], 0
        return self._packets(records.take(flush_indices), shard_ids[flush_indices])

    def _packets(self, records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
        shard_starts = np.flatnonzero(is_run_start(shard_ids))
        packed = build_binary_array(
            records.tobytes(), np.append(shard_starts, len(records)) * records.itemsize
        )
        columns = [
            np.full(len(shard_starts), self._number),
            shard_ids[shard_starts],
            packed,
            pa.nulls(len(shard_starts), pa.binary()),
        ]
        return pa.record_batch(columns, self._schema.names).cast(self._schema)


class _ShardMatches:
    """Decoded matches for one shard.

    ``places`` holds the start positions of matched windows and ``owners`` their document indices. ``record_at``
    maps each position to its index in ``records``, or -1 if it has no match.
    """

    def __init__(self, level: _DoublingLevel, rows: pa.Table):
        is_state_row = rows["bucket"].to_numpy() < 0
        state_rows = rows.filter(is_state_row)
        match_rows = rows.filter(~is_state_row)
        self.documents, _ = _unpack_records(state_rows["documents"], _DOCUMENT_DTYPE)
        self.bounds = sizes_to_offsets(self.documents["words"])
        self.records, packet_offsets = _unpack_records(
            match_rows["records"], level.record
        )
        self.buckets = np.repeat(
            match_rows["bucket"].to_numpy(), np.diff(packet_offsets)
        )
        runs, _ = _unpack_records(state_rows["records"], _DUPLICATE_RUN_DTYPE)
        duplicate_positions, original_positions = (
            concat_ranges(runs[field], runs["windows"])
            for field in ("place", "original")
        )
        self.record_at = np.full(self.bounds[-1], -1)
        self.record_at[self.records["place"]] = np.arange(len(self.records))
        self.record_at[duplicate_positions] = self.record_at[original_positions]
        self.places = np.flatnonzero(self.record_at >= 0)
        self.owners = find_segment_ids(self.bounds, self.places)

    def findings(
        self, doc_indices: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        """Return the document key and ``columns`` for each distinct document in ``doc_indices``.

        Each column must have a value for every document in the shard.
        """
        return pa.table(
            {**{name: self.documents[name] for name in DOC_KEY}, **columns}
        ).take(distinct(doc_indices))


def _find_duplicate_spans(level: _DoublingLevel, rows: pa.Table) -> pa.Table:
    shard = _ShardMatches(level, rows)
    rank_ids = shard.documents["rank_id"][shard.owners]
    should_remove = rank_ids > (
        shard.records["earliest_id"][shard.record_at[shard.places]]
        if level.is_last
        else MAX_ID
    )
    starts, ends, doc_indices = merge_spans(
        shard.places[should_remove],
        shard.places[should_remove] + level.length,
        shard.owners[should_remove],
    )
    return shard.findings(
        doc_indices, spans=to_spans(starts, ends, doc_indices, shard.bounds)
    )


def _find_docs_with_shared_windows(level: _DoublingLevel, rows: pa.Table) -> pa.Table:
    shard = _ShardMatches(level, rows)
    return shard.findings(
        shard.owners, shared_length=np.full(len(shard.documents), level.length)
    )


def _unpack_records(
    packets: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    payload, offsets = flatten_bytes(packets.combine_chunks())
    return np.frombuffer(payload, dtype), offsets // dtype.itemsize


def _extract_keys(records: np.ndarray) -> np.ndarray:
    return records["key_high"].astype(np.uint64) << 32 | records["key_low"]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = Tokens(texts)
    starts, ends = from_spans(spans, words.bounds)
    removed_counts = np.diff(
        sizes_to_offsets(ends - starts)[np.searchsorted(starts, words.bounds)]
    )
    return [words.counts, removed_counts, words.without(starts, ends)]
