"""Deduplicate runs of consecutive lines by winnowing over line hashes, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every n-gram of lines and selects the minimum hash in each
window of n-grams. Identical runs that span a full window select the same n-gram, so no duplicate is missed.
Runs shorter than a window are instead counted exhaustively by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shoptrail.llm.frames import DOC_KEY, join_on_doc_key, doc_key_columns
from shoptrail.operators.joins import skew_join
from shoptrail.workspace import materialize

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_runs(docs: DataFrame, min_run: int = 3, gram: int = 2) -> DataFrame:
    """Remove every run of ``min_run`` consecutive lines that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Lines are trimmed before comparison.
    Blank lines are ignored when comparing and are removed only if they fall inside a removed run. Adds
    ``removed_runs`` (the 0-based ``first`` and ``last`` line of each run), ``n_lines``, ``n_removed_lines`` and
    ``kept_text``.

    A null or empty text has no lines and an empty ``kept_text``. Rows with the same id and text count as one
    document and are not deduplicated against each other. See `frames` for null ids, extra columns and empty input.
    """
    return _remove_lines(docs, _find_long_run_duplicates(docs, min_run, gram))


def remove_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    gram: int = 2,
    min_chars: int = 50,
    min_documents: int = 5,
) -> DataFrame:
    """Like `remove_repeated_runs`, but also deduplicate shorter runs, down to single lines.

    A short duplicate run is removed if it has at least ``min_chars`` characters (e.g. a copied paragraph) or occurs
    in at least ``min_documents`` documents (e.g. boilerplate). Runs below both thresholds, such as "Yes." in two
    documents, are treated as coincidental and kept. The first occurrence of every line is also kept.
    """
    long_dups = _find_long_run_duplicates(docs, min_run, gram)
    if min_run == 1:
        return _remove_lines(docs, long_dups)
    meets_threshold = (F.max("chars") >= min_chars) | (
        count_distinct(*DOC_KEY) >= min_documents
    )
    return _remove_lines(
        docs,
        long_dups.union(
            _find_duplicate_occurrences(
                materialize(_find_short_run_candidates(docs, min_run)), meets_threshold
            )
        ),
    )


def winnow(docs: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return one row per selected n-gram: ``fingerprint`` and ``context`` (lines of all runs that can contain it)."""
    window_size = min_run - gram + 1

    def select_fingerprints(lines: Column, ngrams: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            candidates = F.slice(ngrams, start, window_size)
            return (
                start
                + array_position(candidates, array_min(candidates)).cast("int")
                - 1
            )

        def with_context(position: Column) -> Column:
            first = greatest(position - window_size + 1, lit(1))
            context = F.slice(lines, first, position + min_run - first)
            return struct(
                element_at(ngrams, position).alias("fingerprint"),
                context.alias("context"),
            )

        return transform(
            array_distinct(
                transform(_window_starts(ngrams, window_size), window_argmin)
            ),
            with_context,
        )

    def build_fingerprints(lines: Column) -> Column:
        ngrams = transform(
            _window_starts(lines, gram),
            lambda start: xxhash64(F.slice(lines, start, gram)["hash"]),
        )
        return _evaluate_once(ngrams, lambda hashes: select_fingerprints(lines, hashes))

    return docs.select(*doc_key_columns(), "text").select(
        *DOC_KEY, inline(_evaluate_once(_hash_lines(), build_fingerprints))
    )


def _hash_lines(with_chars: bool = False) -> Column:
    """Return each non-blank line's ``hash``, its ``number`` among all lines and its ``rank`` among non-blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        length_fields = [F.length(line).alias("chars")] if with_chars else []
        return struct(
            xxhash64(line).alias("hash"), line_number.alias("number"), *length_fields
        )

    hashed = transform(
        transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))),
        to_line_struct,
    )
    non_blank = F.filter(hashed, lambda line: line["hash"] != xxhash64(lit("")))
    return transform(non_blank, lambda line, rank: line.withField("rank", rank))


def _find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs more than once."""
    df = materialize(df)
    return skew_join(
        df,
        materialize(df.groupBy(key).count().filter("count > 1").drop("count")),
        key,
        "semi",
    )


def _find_long_run_duplicates(docs: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Find the lines in duplicate runs of ``min_run`` lines, expanding each matched n-gram to every enclosing run."""
    if not 1 <= gram <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    matches = _find_duplicate_rows(winnow(docs, min_run, gram), "fingerprint")
    context = col("context")
    run = explode(
        transform(
            _window_starts(context, min_run),
            lambda start: F.slice(context, start, min_run),
        )
    )
    return _find_duplicate_occurrences(
        materialize(matches.select(*DOC_KEY, run.alias("run")).select(_run_columns()))
    )


def _find_short_run_candidates(docs: DataFrame, min_run: int) -> DataFrame:
    """Return every run shorter than ``min_run`` made up entirely of non-unique lines, with its ``chars``.

    A run that contains a unique line cannot be a duplicate.
    """
    lines, run = col("lines"), col("run")
    hashed = docs.select(*doc_key_columns(), "text").select(
        *DOC_KEY, inline(_hash_lines(with_chars=True))
    )
    sorted_lines = sort_array(collect_set(struct("rank", "number", "hash", "chars")))
    by_document = (
        _find_duplicate_rows(hashed, "hash")
        .groupBy(*DOC_KEY)
        .agg(sorted_lines.alias("lines"))
    )

    def build_runs(length: int) -> Column:
        runs = transform(
            _window_starts(lines, length), lambda start: F.slice(lines, start, length)
        )
        contiguous = F.filter(
            runs,
            lambda window: window[length - 1]["rank"] - window[0]["rank"] == length - 1,
        )
        return coalesce(contiguous, array())

    runs = by_document.select(
        *DOC_KEY, explode(concat(*map(build_runs, range(1, min_run)))).alias("run")
    )
    num_chars = aggregate(run, lit(0), lambda acc, line: acc + line["chars"])
    return runs.select(*_run_columns(), num_chars.alias("chars"))


def _run_columns() -> list[Column | str]:
    """Return the columns that describe a ``run``: document key, line ``hashes`` and line positions (``places``)."""
    positions = transform(
        "run",
        lambda line: struct(line["rank"].alias("rank"), line["number"].alias("number")),
    )
    return [*DOC_KEY, col("run.hash").alias("hashes"), positions.alias("places")]


def _find_duplicate_occurrences(
    runs: DataFrame, having: Column | bool = True
) -> DataFrame:
    """Return the position (``place``) of each line in a run that duplicates an earlier one, for groups that satisfy
    the aggregate condition ``having``. Runs are compared only with the first occurrence, avoiding a pairwise join.
    """
    position = struct(*DOC_KEY, col("places")[0]["rank"].alias("rank"))
    should_remove = (count("*") > 1) & having
    earliest = runs.groupBy("hashes").agg(
        F.min(position).alias("earliest"), should_remove.alias("goes")
    )
    duplicate_groups = materialize(earliest.filter("goes").drop("goes"))
    occurrences = skew_join(
        runs.select(*DOC_KEY, "hashes", "places"), duplicate_groups, "hashes"
    )
    return occurrences.filter(position > col("earliest")).select(
        *DOC_KEY, explode("places").alias("place")
    )


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    return _apply_line_removals(join_on_doc_key(docs, materialize(_merged(lines))))


def _merged(lines: DataFrame) -> DataFrame:
    """Merge each document's consecutive lines into maximal runs (gaps and islands)."""
    positions = col("places")

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later["rank"] > earlier["rank"] + 1, lit(True))

    run_starts = F.filter(
        positions, lambda position, i: has_gap(get(positions, i - 1), position)
    )
    run_ends = F.filter(
        positions, lambda position, i: has_gap(position, get(positions, i + 1))
    )
    runs = arrays_zip(
        run_starts["number"].alias("first"), run_ends["number"].alias("last")
    )
    by_document = lines.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("place")).alias("places")
    )
    return by_document.select(*DOC_KEY, runs.alias("removed_runs"))


def _apply_line_removals(docs: DataFrame) -> DataFrame:
    runs = col("removed_runs")
    text = coalesce("text", lit(""))

    def rebuild_text(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run["last"] + 1), 0)
        ends = array_append(runs["first"], size(lines))
        retained_segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return concat_ws("\n", flatten(retained_segments))

    num_removed = aggregate(
        runs, lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    return docs.withColumns(
        {
            "removed_runs": coalesce(runs, array()),
            "n_lines": when(text != "", size(split(text, "\n")))
            .otherwise(0)
            .cast("long"),
            "n_removed_lines": zeroifnull(num_removed).cast("long"),
            "kept_text": when(runs.isNull(), text).otherwise(
                _evaluate_once(split(text, "\n"), rebuild_text)
            ),
        }
    )


def _window_starts(values: Column, length: int) -> Column:
    """Return the 1-based start index of each sliding window of ``length`` values, or null if there are none."""
    return when(size(values) >= length, sequence(lit(1), size(values) - length + 1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return transform(array(value), func)[0]
