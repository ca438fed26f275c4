import zlib

import duckdb
import pytest

import corpus_pipeline
from shoptrail.llm import pieces, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

STATEMENTS = {
    queries.archive_round_trip: queries.ARCHIVE_ROUND_TRIP_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_passage_removal: queries.REPEATED_PASSAGE_REMOVAL_SQL,
}
OTHER_QUERIES = [
    queries.piece_encoding,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.repeated_line_removal,
    queries.quality_scores,
    queries.language_model_scores,
    queries.simhash_groups,
]
FOOTER = "Home\nAbout us\nContact"
QUESTION = "which of the seven made up rivers runs past the old mill"
ARTICLE = prose(500, 3_000).replace("\n", " ")
# "grawlix" is a test placeholder for toxic language.
INJECTED_TEXTS = {
    200: f"{prose(200)} grawlix",
    201: f"{prose(201)}\n{FOOTER}",
    202: f"{prose(202)}\n{FOOTER}",
    203: prose(1),
    204: ARTICLE,
    205: f"{ARTICLE} again",
    206: f"{prose(206)} {QUESTION}?",
    207: QUESTION,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    labelled_texts = [
        (doc_id, prose(doc_id) + " grawlix" * (doc_id % 5 == 0))
        for doc_id in range(100)
    ]
    texts = [*labelled_texts, *INJECTED_TEXTS.items(), *enumerate(EDGE_CASE_TEXTS, 300)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "src", text and len(text) or None)
            for doc_id, text in texts
        ],
        labels=[
            *[(doc_id, doc_id % 2, int(doc_id % 5 == 0)) for doc_id in range(100)],
            (300, None, None),
        ],
        benchmark=[(1, QUESTION), (1, QUESTION), (2, None), (10, QUESTION.upper())],
        pages=[
            (page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
    )


@pytest.mark.parametrize("corpus", ["sample_shop", "odd_corpus"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    result = query(spark, data_dir)
    expected = connection.execute(STATEMENTS[query])
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_query_returns_one_row_per_document_without_nulls(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == 100 + len(INJECTED_TEXTS) + len(EDGE_CASE_TEXTS)
    )
    assert not any(None in tuple(row) for row in rows)


@pytest.mark.parametrize("query", [*STATEMENTS, *OTHER_QUERIES])
def test_query_handles_all_null_tables(spark, tmp_path, query):
    assert (
        len(
            query(
                spark, write_corpus(tmp_path, **dict.fromkeys(TABLES, [{}, {}]))
            ).collect()
        )
        == 2
    )


def test_quality_model_predicts_held_out_labels(spark, sample_shop):
    labels = queries.read_table(spark, sample_shop, "labels")
    rows = (
        queries.quality_scores(spark, sample_shop)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert sum(row.predicted == row.quality for row in rows) > 0.97 * len(rows)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_shop
):
    rows = (
        queries.language_model_scores(spark, sample_shop).filter("held_out").collect()
    )
    assert sum(row.score > row.base_score for row in rows) > 0.95 * len(rows)


def test_pipeline_applies_every_stage(spark, odd_corpus):
    rows = pieces.decode(
        corpus_pipeline.run(spark, odd_corpus), queries.load_default_piece_model()
    ).collect()
    expected = {doc_id: prose(doc_id) for doc_id in range(100) if doc_id % 5}
    expected |= {
        201: INJECTED_TEXTS[201],
        202: prose(202),
        204: ARTICLE,
        206: f"{prose(206)} ?",
    }
    expected |= {300: "", **dict(enumerate(EDGE_CASE_TEXTS[3:], 303)), 309: "line\n"}
    assert {row.doc_id: row.decoded_text for row in rows} == expected and len(
        rows
    ) == len(expected)
    assert all(
        row.round_trips and (row.n_chars or 0) == len(row.decoded_text) for row in rows
    )


def test_stages_handle_duplicate_rows_and_extra_columns(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents").filter(
        "doc_id IN (1, 2, 300)"
    )
    duplicated = with_conflicting_columns(
        docs.union(docs), "rejected", "kept_text", "n_hit", "fingerprint", "piece_ids"
    )
    *filtered, tokenized = (
        stage(spark, duplicated, odd_corpus) for _, stage in corpus_pipeline.STAGES
    )
    assert [(result.dtypes, result.count()) for result in filtered] == [
        (docs.dtypes, count) for count in (6, 6, 3, 6)
    ]
    assert tokenized.count() == 6


def test_decontamination_does_not_introduce_new_benchmark_matches(spark, tmp_path):
    nested_question = QUESTION.replace(" rivers ", f" {QUESTION} rivers ")
    texts = [
        f"Intro {nested_question} outro",
        f"Intro {QUESTION} outro",
        "Intro only",
        None,
    ]
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=[(1, QUESTION)])
    clean_df = corpus_pipeline.cut_benchmark_passages(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    assert dict(clean_df.select("doc_id", "text").collect()) == {
        1: "Intro  outro",
        2: "Intro only",
        3: None,
    }


def test_interrupted_pipeline_resumes_from_failed_stage(
    spark, odd_corpus, store, monkeypatch, capsys
):
    stage_calls = []

    def drop_null_text(spark, docs, data_dir):
        stage_calls.append("with_text")
        return docs.dropna(subset="text")

    def select_injected_docs(spark, docs, data_dir):
        stage_calls.append("planted")
        should_fail = stage_calls.count("planted") == 1
        return docs.filter(
            "assert_true(doc_id < 0, 'lost') IS NULL"
            if should_fail
            else "doc_id BETWEEN 200 AND 299"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("with_text", drop_null_text), ("planted", select_injected_docs)],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_checkpoints(spark, odd_corpus, store)
    n_docs = 100 + len(INJECTED_TEXTS) + len(EDGE_CASE_TEXTS)
    assert [
        *map(
            tuple,
            corpus_pipeline.run_with_checkpoints(spark, odd_corpus, store).collect(),
        )
    ] == [
        ("with_text", n_docs, n_docs - 1, True, f"{store}/1_with_text/attempt-1"),
        (
            "planted",
            n_docs - 1,
            len(INJECTED_TEXTS),
            False,
            f"{store}/2_planted/attempt-2",
        ),
    ]
    corpus_pipeline.main(["--input", odd_corpus, "--output", store])
    assert (
        stage_calls == ["with_text", "planted", "planted"]
        and "2_planted/attempt-2" in capsys.readouterr().out
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
