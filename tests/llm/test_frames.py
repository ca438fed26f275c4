import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, lit, repeat

from shoptrail.llm.frames import annotate, get_chunk_slices, rechunk_batches
from shoptrail.llm.tokens import Tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    with_conflicting_columns,
    words_of,
)


def test_chunk_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaaa", None, "b" * 30, "cc", "", "dddddddd", "e"])
    assert get_chunk_slices(texts, 10) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert get_chunk_slices(texts[:0]) == []


def test_rechunking_is_independent_of_input_batch_size():
    texts = pa.array(["aaaa", None, "b" * 30, "cc", "", "dddddddd", "e"])
    for batch_size in range(1, len(texts) + 1):
        batches = [
            texts[:0],
            *(
                texts[start : start + batch_size]
                for start in range(0, len(texts), batch_size)
            ),
        ]
        assert list(rechunk_batches(batches, 10)) == [texts[:3], texts[3:6], texts[6:]]
    assert list(rechunk_batches([])) == []


def test_tokenizing_sliced_array_preserves_text_boundaries():
    texts = ["skipped", "no", "gap", *EDGE_CASE_TEXTS]
    tokens = Tokens(pa.array(texts)[1:], lower=True)
    words = [word.decode() for word in tokens.values.to_pylist()]
    assert [words[a:b] for a, b in zip(tokens.bounds, tokens.bounds[1:])] == [
        words_of(lower(t)) for t in texts[1:]
    ]


def test_annotate_preserves_row_alignment_across_chunks(spark):
    docs = spark.range(12, numPartitions=1).select(
        "id", repeat(lit("x"), col("id") * 200_000).alias("text")
    )
    annotated = annotate(docs, lambda texts: [pc.binary_length(texts)], "size long")
    assert [row.size for row in annotated.orderBy("id").select("size").collect()] == [
        n * 200_000 for n in range(12)
    ]


def test_annotate_replaces_conflicting_column_and_evaluates_udf_once_when_filtered(
    spark,
):
    docs = with_conflicting_columns(documents(spark, ["abc"]), "SIZE")
    annotated = annotate(
        docs, lambda texts: [pc.binary_length(texts)], "size long"
    ).filter("size > 1")
    assert (
        annotated._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert annotated.first().asDict() == {
        **docs.drop("SIZE").first().asDict(),
        "size": 3,
    }
