"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as ``<name>.parquet``. Queries that can be expressed
in SQL are accompanied by an equivalent DuckDB statement.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
)

from shoptrail.llm import pieces, quality_rules
from shoptrail.llm.decontamination import decontaminate
from shoptrail.llm.language_model import score_texts, train_language_model
from shoptrail.llm.line_crf import score_quality, train_line_model
from shoptrail.llm.line_dedup import remove_repeated_lines
from shoptrail.llm.piece_model import PieceModel, load_piece_model
from shoptrail.llm.simhash import find_near_duplicate_groups
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.llm.toxicity import score_toxicity, train_chain
from shoptrail.llm.warc import WebArchive
from shoptrail.workspace import scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load `PIECE_MODEL_FILE` from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _is_held_out(num_buckets: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_buckets == 0, lit(False))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read them all back through the capture index."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, scratch_folder(spark, "archive"))
    archive.write(pages)
    return archive.read(archive.index.find_urls(pages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode(docs, load_default_piece_model()).select(
        "doc_id", "n_pieces", "round_trips", "piece_ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarise the matching items."""
    contamination_df = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _build_windows_sql(length: int) -> str:
    """Build the CTEs ``words`` (doc_id, place, word) and ``windows`` (doc_id, place, phrase)."""
    return f"""
split AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS list FROM documents),
words AS (SELECT doc_id, unnest(range(len(list))) AS place, unnest(list) AS word FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {length}
)"""


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
phrases AS (
    SELECT item_id, size, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
),
windows AS (
    SELECT doc_id, place, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM docs, (SELECT DISTINCT size FROM phrases))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules and whether it passes the standard policy."""
    metrics_df = quality_rules.materialize_quality_metrics(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "ledger")
    )
    return quality_rules.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy_version",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for every toxicity category and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, train_chain(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by removing line sequences, long lines and boilerplate lines seen earlier in the corpus."""
    deduped_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed_runs = size("removed_runs").cast("long").alias("n_removed_runs")
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        n_removed_runs,
        col("kept_text").alias("text"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_line_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    )
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("line_scores").cast("long").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5))
        .cast("long")
        .alias("n_bad_lines"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus and its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the remainder."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH {_build_windows_sql(50)},
later AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS gone FROM later)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 3)."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
