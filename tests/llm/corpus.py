"""Small synthetic corpora for tests."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\tWORDS\n",
    "\n\nÄpfel ÉCOLE İstanbul straße 日本語のテキスト 🙂🙂 a b c d e\x85f\n",
    "nul\x00byte \x1f unit \x7f delete",
    "x" * 70_000,
    "same " * 3_000,
    "line\n" * 2_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "an", "or", "el"]


def lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def prose(seed, words=80):
    """Generate sentences of random synthetic words, with a line break after some sentences."""
    rng, parts = random.Random(seed), []
    for position in range(1, words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(
            word
            + (
                "." + rng.choice(" \n")
                if position % 9 == 0 or position == words
                else " "
            )
        )
    return "".join(parts).rstrip()


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples or from plain texts, which use their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, pairs, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with output or intermediate columns, all set to "mine"."""
    intermediate_cols = (
        "row",
        "rank_id",
        "text_hash",
        "salt",
        "count",
        "found",
        "copy",
        "odd.name",
    )
    return docs.select(
        "*", *[lit("mine").alias(name) for name in (*intermediate_cols, *names)]
    )


def write_corpus(folder, **tables):
    """Write all corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)
