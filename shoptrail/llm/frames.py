"""DataFrame helpers for document operators: run NumPy on size-limited chunks and join the results back.

Every operator handles edge cases as follows, unless its docstring says otherwise:

- A null text is treated as empty.
- A null ``doc_id`` sorts last. Different texts with the same id are ordered by hash.
- Duplicate rows each get the same result.
- Extra columns pass through. A result column replaces an input column of the same name.
- An empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import sizes_to_offsets, is_run_start
from shoptrail.session import temporary_defaults

# Approximate bytes of text a task processes at a time. A single text is never split across chunks.
CHUNK_SIZE = 4 << 20
DOC_KEY = ["rank_id", "text_hash"]
MAX_ID = 2**63 - 1
_ROWS_PER_BATCH = 256


def get_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> list[slice]:
    """Return slices that split an array of texts or lists into chunks of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(is_run_start(starts // size)).tolist(), len(values)]
    return list(map(slice, boundaries, boundaries[1:]))


def rechunk_batches(
    batches: Iterable[pa.Array], size: int = CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Yield the chunks `get_chunk_slices` would produce for the concatenated texts, regardless of batch boundaries."""

    def iter_slices_with_chunk_id() -> Iterator[tuple[int, pa.Array]]:
        offsets = [0]
        for texts in batches:
            offsets = offsets[-1] + sizes_to_offsets(
                pc.binary_length(texts).fill_null(0).to_numpy()
            )
            for start, end in pairwise(
                [
                    *np.flatnonzero(is_run_start(offsets[:-1] // size)).tolist(),
                    len(texts),
                ]
            ):
                yield offsets[start] // size, texts[start:end]

    for _, slices in groupby(iter_slices_with_chunk_id(), itemgetter(0)):
        yield pa.concat_arrays([texts for _, texts in slices])


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about one chunk for actions in this context, unless the session sets its own limit.

    By default a batch holds up to 64 MB, and each task keeps several copies of it outside the executor heap.
    """
    return temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_SIZE)}
    )


def annotate(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns of ``schema``, computed by ``kernel``, without a shuffle.

    ``kernel`` receives one chunk of ``input_cols`` (default: ``text``) as Arrow arrays and returns an array of
    the same length for each output column.
    """
    output_cols = StructType.fromDDL(schema).names

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in get_chunk_slices(batch.field(0)):
                yield pa.StructArray.from_arrays(
                    kernel(*batch[chunk].flatten()), output_cols
                )

    temp_col = "found" + "_" * max(map(len, [*df.columns, *output_cols]))
    udf_result = arrow_udf(apply_kernel, schema)(struct(*(input_cols or ["text"])))
    # The explode blocks predicate pushdown, so a later filter on the result cannot evaluate the UDF twice.
    annotated = df.withColumn(temp_col, explode(array(udf_result)))
    return annotated.drop(*output_cols).select("*", f"{temp_col}.*").drop(temp_col)


def map_chunks(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, chunked by text size. ``func`` yields lists of columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[chunk]
            for batch in batches
            for chunk in get_chunk_slices(batch["text"])
        ):
            yield pa.record_batch(list(columns), arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts. Intended for record-by-record file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(record for chunk in chunks for record in chunk.to_pylist())
        while records := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def doc_key_columns() -> list[Column]:
    """Return the non-null `DOC_KEY` columns used to rank and identify documents."""
    rank_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [rank_id.alias("rank_id"), xxhash64("text").alias("text_hash")]


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return each document's `DOC_KEY`, nesting its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per `DOC_KEY`. Unmatched documents get nulls.

    Results are never broadcast: they grow with the corpus and compress too well for on-disk size to be a good estimate.
    """
    result_cols = results.drop(*DOC_KEY).columns
    return (
        wrap_with_doc_key(docs.drop(*result_cols))
        .join(results.hint("merge"), DOC_KEY, "left")
        .select("row.*", *result_cols)
    )
