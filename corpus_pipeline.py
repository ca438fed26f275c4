"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
All stages except the last return the columns of ``documents``. `run` writes each result to Parquet before the next
stage reads it, so an executor failure recomputes at most part of one stage. `run_with_checkpoints`, which the CLI
calls, retains these results, so an application failure recomputes at most one stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shoptrail.llm import pieces
from shoptrail.llm.decontamination import decontaminate
from shoptrail.llm.line_dedup import remove_repeated_lines
from shoptrail.llm.queries import load_default_piece_model, read_table
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.toxicity import score_toxicity, train_chain
from shoptrail.session import open_session
from shoptrail.sinks.console import print_report
from shoptrail.sources.literals import literal_table
from shoptrail.workspace import Folder, IterationState, freeing_scratch, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_MARK_FINISHED = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the documents in ``labels``.

    If there are no toxic examples, no rows are dropped. Null and empty texts are scored as having no features, and
    duplicate rows get the same prediction. Extra columns are dropped, as in every stage.
    """
    chain = train_chain(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs, chain).filter(~col("rejected")).select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, long lines and boilerplate, keeping the first occurrence.

    Documents left empty are dropped. Null and empty input texts pass through unchanged, and duplicate rows are not
    deduplicated against each other.
    """
    deduplicated = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    edited = _apply_text_edits(
        deduplicated,
        changed=col("n_removed_lines") > 0,
        has_words=col("kept_text").rlike(r"\S"),
    )
    return edited.select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Documents are linked when their SimHashes over three-word shingles differ by at most three bits. Null and blank
    texts form one cluster, as do duplicate rows.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle=3, max_distance=3
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove ten-word passages that appear in ``benchmark``, and drop documents left empty.

    Removing a passage makes the surrounding words adjacent. If they form a new match, the document is dropped too, so
    no matches remain. Null and empty input texts pass through unchanged, and duplicate rows get the same edits.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_contaminated = col("n_hit") > 0
    scanned = decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark)
    edited = _apply_text_edits(
        scanned, changed=is_contaminated, has_words=col("n_hit") < col("n_words")
    )
    to_rescan = edited.select(
        struct(*DOCUMENT_COLUMNS).alias("row"),
        when(is_contaminated, col("text")).alias("text"),
    )
    # Materialize between the two passes; otherwise every task would hold a Python worker for each pass.
    return (
        decontaminate(materialize(to_rescan), benchmark)
        .filter(~is_contaminated)
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token IDs. Null or empty text produces no tokens."""
    return pieces.encode(
        docs.select(*DOCUMENT_COLUMNS), load_default_piece_model()
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table in ``sf_dir``. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState(spark)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs, _ = state.save(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage under ``output`` and skip stages that have already completed.

    Pass the same ``output`` to resume, and a new one for different input. Each stage attempt writes to its own
    directory, so nothing is overwritten. Returns one row per ``stage`` with its ``rows_in`` and ``rows_out``,
    whether its checkpoint was ``reused``, and its output ``folder``.
    """
    docs = read_table(spark, sf_dir, "documents")
    report = []
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output}/{stage_number}_{name}"
        attempts = len(Folder(spark, stage_dir).names())
        reused = Folder(spark, f"{stage_dir}/attempt-{attempts}").is_finished_write()
        attempt_dir = f"{stage_dir}/attempt-{attempts if reused else attempts + 1}"
        if not reused:
            with freeing_scratch():
                stage(spark, docs, sf_dir).write.option(_MARK_FINISHED, "true").parquet(
                    attempt_dir
                )
        rows_in = docs.count()
        docs = spark.read.parquet(attempt_dir)
        report.append((name, rows_in, docs.count(), reused, attempt_dir))
    return literal_table(
        spark,
        report,
        "stage string, rows_in long, rows_out long, reused boolean, folder string",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus into training tokens, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="shared folder for all results; name it again to resume",
    )
    args = parser.parse_args(argv)
    print_report(
        "Stages",
        run_with_checkpoints(open_session("corpus pipeline"), args.input, args.output),
    )


def _apply_text_edits(docs: DataFrame, changed: Column, has_words: Column) -> DataFrame:
    edits = {
        "text": when(changed, col("kept_text")).otherwise(col("text")),
        "n_chars": when(changed, length("kept_text")).otherwise(col("n_chars")),
    }
    return docs.filter(~changed | has_words).withColumns(edits)


if __name__ == "__main__":
    main()
