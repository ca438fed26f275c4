import random
from collections import defaultdict

import pytest

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.line_dedup import remove_repeated_lines, remove_repeated_runs, winnow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sliding_windows,
    with_conflicting_columns,
    write_corpus,
)


def brute_force(texts, min_run):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        stripped_lines = [
            (line_no, line.strip(" \t\x0b\x0c\r")) for line_no, line in enumerate(lines)
        ]
        for run in sliding_windows(
            [line for line in stripped_lines if line[1]], min_run
        ):
            line_numbers, content = zip(*run)
            if content in seen:
                removed.update(line_numbers)
            seen.add(content)
        yield [
            content
            for line_no, content in stripped_lines
            if content and line_no not in removed
        ]


@pytest.mark.parametrize(("min_run", "gram"), [(1, 1), (3, 2), (5, 2)])
def test_repeated_run_removal_matches_brute_force(spark, min_run, gram):
    rng = random.Random(min_run)
    line_pool = ["a", "b", "c", " a\r", "d e", "", " "]
    texts = [
        *("\n".join(rng.choices(line_pool, k=rng.randint(0, 16))) for _ in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    actual = (
        remove_repeated_runs(documents(spark, texts), min_run, gram)
        .orderBy("doc_id")
        .collect()
    )
    assert [*brute_force([row.kept_text for row in actual], 10**6)] == [
        *brute_force(texts, min_run)
    ]


def test_extends_matches_in_both_directions_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\n\nc\nd\ne\n\ny\na\nb"),
        (1, "a\nb\nc\nd\ne"),
        (None, "c\nd\ne"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[1]]), "removed_runs", "kept_text"
    )
    actual = remove_repeated_runs(docs).orderBy("doc_id").collect()
    assert [
        (
            row.kept_text,
            row.n_lines,
            row.n_removed_lines,
            [*map(tuple, row.removed_runs)],
        )
        for row in actual
    ] == [
        ("", 3, 3, [(0, 2)]),
        ("a\nb\nc\nd\ne", 5, 0, []),
        ("a\nb\nc\nd\ne", 5, 0, []),
        ("x\n\ny\na\nb", 11, 6, [(1, 6)]),
        ("", 0, 0, []),
        ("", 0, 0, []),
    ]
    assert {row.rank_id for row in actual} == {"mine"}


def test_winnowing_selects_about_two_ngrams_per_window(spark):
    docs = documents(spark, ["\n".join(map(str, range(30_000)))])
    assert winnow(docs, min_run=10, gram=2).count() == pytest.approx(
        30_000 * 2 / 10, rel=0.1
    )


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    docs = documents(spark, [])
    assert remove_repeated_runs(docs).collect() == []
    for result in (winnow(docs, 3, 2), remove_repeated_runs(docs)):
        assert "Python" not in result._jdf.queryExecution().toString()


def test_query_and_stage_deduplicate_common_footer_and_long_line(spark, tmp_path):
    # The footer and paragraph are synthetic test data.
    footer = "Share this page"
    paragraph = " ".join(f"word{i}" for i in range(60))
    texts = [
        *(f"Story {i}\n{footer}" for i in range(60)),
        f"Yes.\nA\n{paragraph}",
        f"{paragraph}\nB\nYes.",
    ]
    expected = dict(
        enumerate(
            [texts[0], *(f"Story {i}" for i in range(1, 60)), texts[60], "B\nYes."]
        )
    )
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    stage_df = corpus_pipeline.drop_repeated_lines(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    for result in (queries.repeated_line_removal(spark, data_dir), stage_df):
        assert dict(result.select("doc_id", "text").collect()) == expected


@pytest.mark.parametrize(("min_run", "gram"), [(1, 1), (3, 2), (5, 2)])
def test_removes_only_duplicate_runs_meeting_line_char_or_document_threshold(
    spark, min_run, gram
):
    rng = random.Random(min_run)
    line_pool = [
        *(f"{i}{'é' * rng.choice([0, 10, 23, 24, 47, 48])}" for i in range(150)),
        *["", " "] * 15,
    ]
    rng.shuffle(line_pool)
    blocks = [
        line_pool[start : start + size]
        for start in range(len(line_pool))
        for size in (1, 1, 2, 2, 3, 7)
    ]
    texts = [
        *("\n".join(sum(rng.choices(blocks, k=4), [])) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    doc_lines = [*brute_force(texts, 10**6)]
    occurrences = defaultdict(list)
    removed = set()
    for doc, lines in enumerate(doc_lines):
        for length in range(1, min_run + 1):
            for start, run in enumerate(sliding_windows(lines, length)):
                occurrences[run].append((doc, start))
    for run, positions in occurrences.items():
        if (
            len(run) == min_run
            or len("".join(run)) >= 50
            or len({doc for doc, _ in positions}) >= 5
        ):
            removed.update(
                (doc, start + offset)
                for doc, start in positions[1:]
                for offset in range(len(run))
            )
    expected = [
        [line for i, line in enumerate(lines) if (doc, i) not in removed]
        for doc, lines in enumerate(doc_lines)
    ]
    actual = (
        remove_repeated_lines(documents(spark, texts), min_run, gram)
        .orderBy("doc_id")
        .collect()
    )
    assert [*brute_force([row.kept_text for row in actual], 10**6)] == expected


def test_intra_document_repeats_and_duplicate_rows_do_not_count_as_boilerplate(spark):
    text = "\n".join(f"Yes.\n{i}" for i in range(6))
    docs = with_conflicting_columns(
        documents(spark, [*[(1, text)] * 6, (None, "Yes.")]), "hash", "chars", "lines"
    )
    assert [row.n_removed_lines for row in remove_repeated_lines(docs).collect()] == [
        0
    ] * 7
