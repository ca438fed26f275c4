"""Rule-based quality filtering backed by a per-document metrics table.

The texts are scanned once to compute metrics and a bitmask of failed rules. Policies and ablations are bitwise
operations on the stored metrics table, so evaluating another policy never rescans the texts.
"""

from __future__ import annotations

import enum
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.llm.arrays import sizes_to_offsets, find_segment_ids
from shoptrail.llm.frames import annotate
from shoptrail.llm.tokens import Lines, Tokens, get_covered_tokens

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_digits",
    "n_control",
    "n_lines",
    "n_short_lines",
    "n_sentence_lines",
    "n_dup_lines",
    "n_dup_line_words",
    "top_word_count",
    "n_repeat_words",
    "n_long_repeat_words",
)
_SHORT_LINE_BYTES = 30
_REPEAT_WINDOW, _LONG_REPEAT_WINDOW = 5, 10


class Rule(enum.IntFlag):
    """Bit flag for each rule. Stored metrics depend on these values, so a new or changed rule needs a new bit."""

    TOO_FEW_WORDS = 1 << 0
    REPEATED_PHRASES = 1 << 1
    SYMBOL_HEAVY = 1 << 2
    SHOUTING = 1 << 3
    DOMINANT_WORD = 1 << 4
    CONTROL_CHARACTERS = 1 << 5
    DIGIT_HEAVY = 1 << 6
    ODD_WORD_LENGTH = 1 << 7
    DUPLICATE_LINES = 1 << 8
    DUPLICATE_LINE_WORDS = 1 << 9
    REPEATED_PASSAGES = 1 << 10
    UNFINISHED_LINES = 1 << 11
    SHORT_LINES = 1 << 12


FAILURE_CONDITIONS = {
    Rule.TOO_FEW_WORDS: "n_words < 10",
    Rule.REPEATED_PHRASES: "100 * n_repeat_words > 20 * n_words",
    Rule.SYMBOL_HEAVY: "100 * n_symbols > 25 * n_words",
    Rule.SHOUTING: "100 * n_upper > 40 * word_chars",
    Rule.DOMINANT_WORD: "top_word_count >= 10 AND 100 * top_word_count > 30 * n_words",
    Rule.CONTROL_CHARACTERS: "100 * n_control > word_chars",
    Rule.DIGIT_HEAVY: "100 * n_digits > 50 * word_chars",
    Rule.ODD_WORD_LENGTH: "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    Rule.DUPLICATE_LINES: "100 * n_dup_lines > 30 * n_lines",
    Rule.DUPLICATE_LINE_WORDS: "100 * n_dup_line_words > 10 * n_words",
    Rule.REPEATED_PASSAGES: "100 * n_long_repeat_words > 10 * n_words",
    Rule.UNFINISHED_LINES: "100 * n_sentence_lines < 12 * n_lines",
    Rule.SHORT_LINES: "100 * n_short_lines > 67 * n_lines",
}
ALL_RULES = Rule(sum(FAILURE_CONDITIONS))


@dataclass(frozen=True)
class Policy:
    """Filter policy that keeps documents failing no ``fatal`` rule and at most ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: Rule
    minor: Rule = Rule(0)
    tolerated: int = 0

    def keeps(self) -> Column:
        """Return whether a metrics row passes the policy, or null if the row predates any of the policy's rules."""
        failures = col("failures")
        required_mask = int(self.fatal | self.minor)
        within_tolerance = (
            bit_count(failures.bitwiseAND(int(self.minor))) <= self.tolerated
        )
        passes = (failures.bitwiseAND(int(self.fatal)) == 0) & within_tolerance
        return when(col("evaluated").bitwiseAND(required_mask) == required_mask, passes)

    def without(self, rules: Rule) -> Policy:
        return replace(self, fatal=self.fatal & ~rules, minor=self.minor & ~rules)


_NON_PROSE_RULES = (
    Rule.SYMBOL_HEAVY
    | Rule.SHOUTING
    | Rule.DOMINANT_WORD
    | Rule.CONTROL_CHARACTERS
    | Rule.DIGIT_HEAVY
)
BASE_POLICY = Policy(1, Rule.TOO_FEW_WORDS | Rule.REPEATED_PHRASES)
STANDARD_POLICY = Policy(
    2,
    BASE_POLICY.fatal | _NON_PROSE_RULES,
    minor=ALL_RULES & ~(BASE_POLICY.fatal | _NON_PROSE_RULES),
    tolerated=2,
)
STRICT_POLICY = Policy(3, ALL_RULES)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the `MEASUREMENTS`, and the ``evaluated`` and ``failures`` bitmasks for each document.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. ``n_repeat_words`` counts
    the words in 5-grams that occur at least twice in the text; ``n_long_repeat_words`` does the same for 10-grams.

    A null or empty text gets 0 for every metric and fails `Rule.TOO_FEW_WORDS`. Duplicate rows and rows with null ids
    are preserved, extra columns are dropped, and empty input produces an empty result.
    """
    metrics_df = annotate(
        docs.select("doc_id", "text"),
        _measure_texts,
        ", ".join(f"{name} long" for name in MEASUREMENTS),
    )
    failures = sum(
        expr(condition).cast("long") * int(rule)
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return metrics_df.drop("text").withColumns(
        {"evaluated": lit(int(ALL_RULES)).cast("long"), "failures": failures}
    )


def materialize_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics for ``docs`` as Parquet to ``path``, which must not exist, and read them back."""
    metrics_df = compute_quality_metrics(docs)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (the names of the policy rules that the row fails)."""
    failed_rules = _format_rule_names(
        col("failures").bitwiseAND(int(policy.fatal | policy.minor))
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Measure each rule's impact under ``policy``, from a single aggregation of the metrics by failure bitmask.

    For each ``rule``, report how many documents fail it, how many documents and words would be recovered by disabling
    only that rule, and which other rules fail on all (``always_with``) or any (``ever_with``) of its failing documents.
    """
    counts_df = metrics_df.groupBy("evaluated", "failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(rule.name.lower()).alias("rule"),
            (col("failures").bitwiseAND(int(rule)) != 0).alias("fails"),
            (policy.without(rule).keeps() & ~policy.keeps()).alias("recovered"),
            col("failures").bitwiseAND(~int(rule)).alias("others"),
        )
        for rule in FAILURE_CONDITIONS
    ]

    def sum_if(condition_col: str, value_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    other_failures = when(col("fails"), col("others"))
    return (
        counts_df.select("docs", "words", inline(array(*ablations)))
        .groupBy("rule")
        .agg(
            sum_if("fails", "docs").alias("failing_docs"),
            sum_if("recovered", "docs").alias("recovered_docs"),
            sum_if("recovered", "words").alias("recovered_words"),
            _format_rule_names(bit_and(other_failures)).alias("always_with"),
            _format_rule_names(bit_or(other_failures)).alias("ever_with"),
        )
    )


def _format_rule_names(bitmask: Column) -> Column:
    names = [
        when(bitmask.bitwiseAND(int(rule)) != 0, rule.name.lower())
        for rule in FAILURE_CONDITIONS
    ]
    return concat_ws(",", *names)


def _measure_texts(texts: pa.Array) -> list[np.ndarray]:
    words = Tokens(texts)
    lines = Lines(texts, words)
    byte_counts = words.count_byte_classes(words.text_bounds[:-1])
    repeated_ngrams = dict(enumerate(words.repeated_windows(_LONG_REPEAT_WINDOW), 1))
    top_word_count = np.minimum(words.counts, 1)
    repeat_positions, occurrences = repeated_ngrams[1]
    np.maximum.at(
        top_word_count, find_segment_ids(words.bounds, repeat_positions), occurrences
    )

    def sum_per_doc(line_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(line_values)[lines.bounds])

    def count_repeat_words(ngram_size: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                get_covered_tokens(repeated_ngrams[ngram_size][0], ngram_size),
                words.bounds,
            )
        )

    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(sizes_to_offsets(words.ends - words.starts)[words.bounds])
        - byte_counts["continuation"],
        "n_symbols": byte_counts["symbol"],
        "n_upper": byte_counts["upper"],
        "n_digits": byte_counts["digit"],
        "n_control": byte_counts["control"],
        "n_lines": np.diff(lines.bounds),
        "n_short_lines": sum_per_doc(lines.sizes < _SHORT_LINE_BYTES),
        "n_sentence_lines": sum_per_doc(lines.ends_sentence),
        "n_dup_lines": sum_per_doc(lines.repeats_earlier),
        "n_dup_line_words": sum_per_doc(
            lines.repeats_earlier * np.diff(lines.word_bounds)
        ),
        "top_word_count": top_word_count,
        "n_repeat_words": count_repeat_words(_REPEAT_WINDOW),
        "n_long_repeat_words": count_repeat_words(_LONG_REPEAT_WINDOW),
    }
    return [metrics[name] for name in MEASUREMENTS]
