"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Inputs that tend to break operators: null, blanks, unusual whitespace, multibyte characters, repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "ONE",
    "Ünï çödé no-break em 😀 日本語 \x00 \x1c İ",
    "a " * 70,
    "ab cd " * 40,
    "x" * 300,
    "x" * 299 + "y",
    "#*$%&|<> <|endoftext|>\r\n#*$%&|<> <|endoftext|>\r\n",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position, num_deleted, num_inserted = rng.randrange(len(words)), *rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_deleted] = [
            generate_text(rng, 1)
        ] * num_inserted
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], sources: str = "s"
) -> DataFrame:
    """Create a multi-partition documents DataFrame with zero-based IDs and round-robin sources."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, *rows).repartition(3, "doc_id")


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect rows in ``doc_id`` order, as values for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]
