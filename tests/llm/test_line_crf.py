from itertools import product

import numpy as np
import pytest

from shoptrail.llm.fitting import sigmoid
from shoptrail.llm.line_crf import forward_backward, score_quality, train_line_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


def junk(seed):
    """Return synthetic, deliberately corrupted prose."""
    return prose(seed).replace(" ", "$$$ ") if seed % 2 else prose(seed).upper()


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        junk(doc_id) if doc_id % 5 == 0 else prose(doc_id) for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 > 0), None) for doc_id in range(400)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None]), "good", "lines", "quality"
    )
    return train_line_model(
        docs,
        make_df(
            spark, [*labels, (400, 0, 0), (1, None, 0), (None, 1, 1)], TABLES["labels"]
        ),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 2, (2, 2))
    offsets = np.array([0, 6, 6, 7, 11])
    expected_marginals, expected_log_z = [], 0
    for sequence in np.split(emissions, offsets[1:-1]):
        labellings = np.array([*product([0, 1], repeat=len(sequence))], int)
        weights = np.exp(
            labellings @ sequence
            + transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected_marginals.extend(weights @ labellings / weights.sum())
        expected_log_z += np.log(weights.sum())
    forward, backward, log_z = forward_backward(emissions, transitions, offsets)
    assert sigmoid(forward + backward) == pytest.approx(
        expected_marginals
    ) and log_z == pytest.approx(expected_log_z)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text, bad_text = prose(1000, 240), junk(1001)
    row = score_quality(
        documents(spark, [f"{good_text}\n \n{bad_text}"]), model
    ).first()
    lines = [*good_text.split("\n"), *bad_text.split("\n")]
    assert [score > 0.5 for score in row.line_scores] == [
        line in good_text for line in lines
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line.encode()) for line in lines])
    )


def test_adjacent_lines_affect_line_score(spark, model):
    texts = [
        f"{make_context(1)}\nka lo$ mi.\n{make_context(3)}"
        for make_context in (prose, junk)
    ]
    rows = score_quality(documents(spark, texts), model).orderBy("doc_id").collect()
    score_in_prose, score_in_junk = (
        row.line_scores[prose(1).count("\n") + 1] for row in rows
    )
    assert score_in_prose > score_in_junk


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    actual = score_quality(docs, model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [
        (row.score, row.line_scores) for row in actual if row.doc_id in (0, 1, 2)
    ] == [(0, [])] * 3
    assert score_quality(documents(spark, []), model).collect() == []
    untrained_model = train_line_model(docs, make_df(spark, [], TABLES["labels"]))
    assert (
        score_quality(documents(spark, [prose(1)]), untrained_model).first().score
        == 0.5
    )
