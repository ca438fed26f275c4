import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    Rule,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    materialize_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sliding_windows,
    with_conflicting_columns,
    words_of,
)

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    Rule.TOO_FEW_WORDS: prose(1, 9),
    Rule.REPEATED_PHRASES: prose(2, 30) + " " + prose(2, 30),
    Rule.SYMBOL_HEAVY: prose(3).replace(" ", "# "),
    Rule.SHOUTING: prose(4).upper(),
    Rule.DOMINANT_WORD: prose(5).replace(" ", " cheap "),
    Rule.CONTROL_CHARACTERS: prose(6).replace("a", "\x01"),
    Rule.DIGIT_HEAVY: " ".join(map(str, range(1000, 1050))) + ".",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    fragments = ["a ", "b ", "a b a\n", "é€ ", "\n", " \n", "#|x ", "a b a\r\n"]
    noisy_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(150)
    ]
    return [
        *LOW_QUALITY_TEXTS.values(),
        *map(prose, range(20)),
        *noisy_texts,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def ledger(spark, texts, tmp_path_factory):
    docs = with_conflicting_columns(documents(spark, texts), "n_words", "failures")
    return materialize_quality_metrics(
        docs, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    counts = Counter(sliding_windows(words, 5))
    repeated = {
        start + i
        for start, ngram in enumerate(sliding_windows(words, 5))
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_repeat_words": len(repeated),
        "kept": len(words) >= 10 and 100 * len(repeated) <= 20 * len(words),
    }


def test_quality_metrics_match_brute_force(ledger, texts):
    rows = apply_policy(ledger, BASE_POLICY).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected


def test_low_quality_texts_set_expected_failure_bit_and_clean_texts_pass(ledger):
    rows = apply_policy(ledger).orderBy("doc_id").collect()
    for row, rule in zip(rows, LOW_QUALITY_TEXTS):
        assert Rule(row.failures) & STANDARD_POLICY.fatal == rule and not row.kept
        assert rule.name.lower() in row.failed_rules.split(",")
    assert all(
        row.kept for row in rows[len(LOW_QUALITY_TEXTS) : len(LOW_QUALITY_TEXTS) + 20]
    )


def test_repeated_word_ratio_of_exactly_20_percent_passes(spark):
    def make_text(n_filler_words):
        return " ".join(["a b c d e", *map(str, range(n_filler_words)), "a b c d e"])

    result = apply_policy(
        compute_quality_metrics(documents(spark, [make_text(40), make_text(39)])),
        BASE_POLICY,
    ).orderBy("doc_id")
    assert [row.kept for row in result.collect()] == [True, False]


@pytest.mark.parametrize("policy", [STANDARD_POLICY, STRICT_POLICY])
def test_ablations_match_rerunning_policy_without_each_rule(ledger, policy):
    def passes(failures):
        return (
            not failures & policy.fatal
            and (failures & policy.minor).bit_count() <= policy.tolerated
        )

    rows = ledger.collect()
    report = {row.rule: row for row in compute_rule_ablations(ledger, policy).collect()}
    for rule in Rule:
        failing = [row for row in rows if row.failures & rule]
        recovered = [
            row.n_words
            for row in failing
            if passes(row.failures - rule) and not passes(row.failures)
        ]
        implied = [
            other
            for other in Rule
            if failing and other != rule and all(r.failures & other for r in failing)
        ]
        actual = report[rule.name.lower()]
        assert actual[1:5] == (
            len(failing),
            len(recovered),
            sum(recovered),
            ",".join(r.name.lower() for r in implied),
        )


def test_policy_result_is_null_when_required_rules_were_not_evaluated(ledger):
    stale_metrics_df = ledger.withColumn("evaluated", lit(int(BASE_POLICY.fatal)))
    assert (
        apply_policy(stale_metrics_df, STANDARD_POLICY)
        .filter("kept IS NOT NULL")
        .isEmpty()
    )
    assert apply_policy(stale_metrics_df, BASE_POLICY).filter("kept IS NULL").isEmpty()


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "a")])
    assert [row.n_words for row in compute_quality_metrics(docs).collect()] == [1] * 3
    assert (
        compute_rule_ablations(compute_quality_metrics(documents(spark, []))).collect()
        == []
    )
