import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm import saved_models
from shoptrail.llm.language_model import score_texts, train_language_model
from shoptrail.llm.line_crf import score_quality, train_line_model
from shoptrail.llm.toxicity import score_toxicity, train_chain
from shoptrail.workspace import freeing_scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, TABLES, documents, prose
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    # The toxic and low-quality content is synthetic test data.
    return documents(
        spark,
        [
            *(prose(doc_id) + " fool $$$" * (doc_id % 4 == 0) for doc_id in range(100)),
            *EDGE_CASE_TEXTS,
        ],
    )


def make_labels(spark, count):
    rows = [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 0)) for doc_id in range(count)
    ]
    return make_df(spark, rows, TABLES["labels"])


@pytest.mark.parametrize(("labelled", "rejected"), [(100, 25), (0, 0)])
def test_classifier_chain_round_trip_preserves_scores(
    spark, docs, store, labelled, rejected
):
    chain = train_chain(docs, make_labels(spark, labelled))
    saved_models.save_chain(spark, chain, store)
    scores = collect_sorted_rows(
        score_toxicity(docs, saved_models.load_chain(spark, store))
    )
    assert (
        scores == collect_sorted_rows(score_toxicity(docs, chain))
        and sum(row[-1] for row in scores) == rejected
    )


def test_line_model_round_trips_and_rejects_overwrite_or_wrong_model_type(
    spark, docs, store
):
    model = train_line_model(docs, make_labels(spark, 100))
    saved_models.save_line_model(spark, model, store)
    loaded_model = saved_models.load_line_model(spark, store)
    assert collect_sorted_rows(
        score_quality(docs, loaded_model)
    ) == collect_sorted_rows(score_quality(docs, model))
    with pytest.raises(AnalysisException, match="already exists"):
        saved_models.save_line_model(spark, model, store)
    with pytest.raises(ValueError, match="holds no toxicity chain"):
        saved_models.load_chain(spark, store)


def test_saved_language_model_is_usable_after_scratch_cleanup(spark, docs, store):
    with freeing_scratch():
        model = train_language_model(
            docs, frequent_words=20, slices=1, shipped_words=40
        )
        expected = collect_sorted_rows(score_texts(docs, model))
        saved_models.save_language_model(spark, model, store)
    assert_same_rows(
        score_texts(docs, saved_models.load_language_model(spark, store)), expected
    )
