import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shoptrail.llm.fitting import sample_labelled_docs, minimize
from shoptrail.llm.queries import read_table
from shoptrail.llm.toxicity import score_toxicity, train_chain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def chain(spark):
    # "grawlix" and "jarns" are test placeholders for two categories of toxic language.
    examples = [
        (doc_id, int(doc_id % 7 == 0), int(doc_id % 11 == 0)) for doc_id in range(300)
    ]
    docs = documents(
        spark,
        [
            prose(doc_id) + " grawlix" * rude + " JARNS!" * mean
            for doc_id, rude, mean in examples
        ],
    )
    rows = [
        (doc_id, None if doc_id == 1 else rude, mean, rude | mean)
        for doc_id, rude, mean in examples
    ]
    labels = make_df(
        spark,
        [*rows, *rows[:5], (None, 1, 1, 1)],
        "doc_id long, rude int, mean int, toxic int",
    )
    return train_chain(
        with_conflicting_columns(docs, "toxic", "family"),
        labels,
        ("rude", "mean", "toxic"),
        cues={},
    )


def test_chained_classifiers_use_earlier_predictions(spark, chain):
    assert [len(classifier.chain_weights) for classifier in chain.links] == [0, 1, 2]
    assert (chain.links[-1].chain_weights > 0).all()
    texts = [prose(1000), prose(1001, 50_000) + " Grawlix.", "jarns " + prose(1002)]
    actual = score_toxicity(documents(spark, texts), chain).orderBy("doc_id").collect()
    assert [
        (row.rude_score > 0.5, row.mean_score > 0.5, row.rejected) for row in actual
    ] == [
        (False, False, False),
        (True, False, True),
        (False, True, True),
    ]


def test_edge_case_rows_are_scored_and_not_rejected(spark, chain):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxic_score", "rejected"),
        chain,
    ).collect()
    assert [(0 <= row.toxic_score < 0.5, row.rejected) for row in actual] == [
        (True, False)
    ] * len(rows)
    assert score_toxicity(documents(spark, []), chain).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None)]])
def test_rejects_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    chain = train_chain(docs, make_df(spark, labels, "doc_id long, toxic int"))
    assert not any(row.rejected for row in score_toxicity(docs, chain).collect())


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    scored_df = score_toxicity(docs, train_chain(docs, labels.filter(~held_out))).join(
        labels.filter(held_out), "doc_id"
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_labelled_sample_respects_limit_and_deduplicates_by_id(spark):
    docs = documents(spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e")])
    labels = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 7), (4, 1), (None, 1)],
        "doc_id long, toxic int",
    )
    assert collect_sorted_rows(sample_labelled_docs(docs, labels, ["toxic"], 10)) == [
        (1, 1, "a"),
        (2, 0, "c"),
    ]
    assert sample_labelled_docs(docs, labels, ["toxic"], 1).count() == 1


def test_optimizer_converges_on_ill_conditioned_problem():
    scale = np.logspace(0, 3, 6)
    target = np.arange(6.0)
    solution = minimize(
        lambda x: (scale @ (x - target) ** 2, 2 * scale * (x - target)),
        6,
        tolerance=1e-14,
    )
    assert solution == pytest.approx(target, abs=1e-4)
