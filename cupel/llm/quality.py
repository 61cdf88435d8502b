"""Quality rules that remove boilerplate lines and flag low-quality documents.

Menus, footers and licence notices look like prose within a single document, so they are detected
by their document frequency within a host or across the whole corpus.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    inline,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.functions.columns import ColumnOrName, as_column
from cupel.llm.batches import (
    Batches,
    rows_to_batch,
    is_run_start,
    iter_rows,
    split_batches,
)
from cupel.llm.documents import KEY_COLUMNS, annotate, select_keyed_texts, remove_lines
from cupel.llm.words import HASH_MULTIPLIER, split_exact_words
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

# Symbols that are common in markup, code and spam, but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_PUNCTUATION = string.punctuation.encode()
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_TYPE = pa.struct({"line_no": pa.int32(), "line": pa.int64(), "words": pa.int32()})
_PROFILE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*KEY_COLUMNS, "host", "content", *METRICS], pa.int64()),
        "lines": pa.list_(_LINE_TYPE),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering."""

    max_texts_per_host: int = (
        20  # remove a line from a host if more of its texts contain it
    )
    max_texts_overall: int = (
        200  # remove a line globally if more corpus texts contain it
    )
    max_host_percent: float = (
        5  # per-host threshold as a percentage of the host's texts
    )
    min_texts_per_host: int = (
        5  # texts that must contain a line for max_host_percent to apply
    )
    max_overall_percent: float = 0.5  # global threshold as a percentage of all texts
    min_texts_overall: int = (
        10  # texts that must contain a line for max_overall_percent to apply
    )
    min_words: int = 10  # checked both before and after line removal
    min_kept_percent: int = (
        30  # percentage of words that must remain after line removal
    )
    repeat_words: int = 5  # n-gram size for detecting repetition within a text
    max_repeat_percent: int = (
        20  # maximum percentage of words covered by repeated n-grams
    )


def apply_quality_rules(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag whether each document passes the rules.

    Line comparison ignores case, ASCII punctuation and whitespace, and treats all digits as equal.
    Identical texts count once, so duplicate documents are not mistaken for boilerplate. The output
    columns are:

    * metrics of the original text: ``n_words``, ``word_chars`` (code points in words),
      ``n_symbols``, ``n_dup_lines`` (non-blank repeats of an earlier line) and ``n_repeat_words``;
    * ``base_failed``: whether the original text is too short or too repetitive;
    * ``n_removed_lines``, ``n_removed_words``, and the remaining ``text``;
    * ``kept``: whether the document passes the base rules and retains enough words.

    Lines exactly at a maximum threshold are retained, as are lines with only punctuation or
    whitespace. Null hosts are treated as one host. Null or empty text has all-zero metrics and
    fails. See :mod:`cupel.llm.documents` for duplicate rows, null ids and column name conflicts.
    Empty input returns no rows.
    """
    host = xxhash64(as_column(host).cast("string"))
    profile_batches = partial(_compute_profiles, rules.repeat_words)
    profiles = select_keyed_texts(docs, host=host).mapInArrow(
        profile_batches, from_arrow_schema(_PROFILE_SCHEMA)
    )
    profiles = materialize(profiles.dropDuplicates(KEY_COLUMNS))

    lines = profiles.select(*KEY_COLUMNS, "host", inline("lines"))
    removed_lines = lookup_join(
        lines, _find_boilerplate_lines(profiles, rules), ["host", "line"], "semi"
    )
    removals = removed_lines.groupBy(*KEY_COLUMNS).agg(
        collect_list("line_no").alias("line_numbers"), F.sum("words").alias("lost")
    )
    annotations = (
        profiles.select(*KEY_COLUMNS, *METRICS)
        .join(removals, KEY_COLUMNS, "left")
        .fillna({"lost": 0})
    )

    n_words = col("n_words")
    n_remaining = expr("n_words - lost")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_kept_percent * n_words
    )
    output_columns = {
        "text": remove_lines(col("doc.text"), col("line_numbers")),
        **{name: name for name in METRICS},
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_remaining,
        "n_removed_lines": "bigint(nvl(array_size(line_numbers), 0))",
        "n_removed_words": "lost",
    }
    return annotate(docs, annotations, output_columns, [host])


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``(host, line)`` pairs to remove as boilerplate."""

    def count_texts_per_line(*group_columns: str) -> DataFrame:
        texts = profiles.select(
            *group_columns, "content", array_distinct("lines.line").alias("lines")
        )
        text_lines = texts.dropDuplicates([*group_columns, "content"]).withColumn(
            "line", explode("lines")
        )
        return text_lines.groupBy(*group_columns, "line").count()

    doc_freq = col("count")
    n_texts = profiles.select("content").distinct().count()
    exceeds_percent = (doc_freq >= rules.min_texts_overall) & (
        100 * doc_freq > rules.max_overall_percent * n_texts
    )
    global_boilerplate = count_texts_per_line().where(
        (doc_freq > rules.max_texts_overall) | exceeds_percent
    )
    line_counts = lookup_join(
        count_texts_per_line("host"),
        global_boilerplate.toDF("line", "overall"),
        ["line"],
    )
    is_boilerplate = (doc_freq > rules.max_texts_per_host) | col("overall").isNotNull()

    meets_host_min = doc_freq >= rules.min_texts_per_host
    host_sizes = profiles.groupBy("host").agg(count_distinct("content").alias("texts"))
    line_counts = lookup_join(
        line_counts.where(is_boilerplate | meets_host_min), host_sizes, ["host"]
    )
    is_boilerplate |= meets_host_min & (
        100 * doc_freq > rules.max_host_percent * col("texts")
    )
    return line_counts.where(is_boilerplate).select("host", "line")


def _compute_profiles(repeat_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        repeat_counts = _count_repeated_ngram_words(
            batch["text"], repeat_words
        ).tolist()
        rows = zip(
            iter_rows(batch, *KEY_COLUMNS, "host", "text"), repeat_counts, strict=True
        )
        yield rows_to_batch(
            [(*key, *_profile_text(text, n)) for (*key, text), n in rows],
            _PROFILE_SCHEMA,
        )


def _profile_text(text: str, n_repeat_words: int) -> tuple:
    """Return the text's hash, its :data:`METRICS`, and a record per non-empty normalized line."""
    raw = text.encode()
    lines = raw.split(b"\n")
    word_counts = [len(line.split()) for line in lines]
    non_blank_lines = [
        line for line, count in zip(lines, word_counts, strict=True) if count
    ]
    normalized = (
        text.lower().encode().translate(_DIGITS_AS_ZERO, _PUNCTUATION + b" \t\v\f\r")
    )
    return (
        _signed_hash(raw),
        sum(word_counts),
        len(raw.translate(None, _NON_WORD_BYTES)),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeat_words,
        [
            (n, _signed_hash(line), word_counts[n])
            for n, line in enumerate(normalized.split(b"\n"))
            if line
        ],
    )


def _signed_hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _count_repeated_ngram_words(texts: pa.Array, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    words = split_exact_words(texts)
    hashes, in_bounds = words.ngrams(ngram_size)
    starts = np.flatnonzero(in_bounds)
    ngram_keys = (
        hashes[starts] + words.text_no[starts].view(np.uint64) * HASH_MULTIPLIER
    )
    order = np.argsort(ngram_keys)
    duplicate_idx = np.flatnonzero(~is_run_start(ngram_keys[order]))
    repeat_starts = starts[order[np.r_[duplicate_idx - 1, duplicate_idx]]]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(ngram_size):
        is_covered[repeat_starts + offset] = True
    return np.bincount(words.text_no[is_covered], minlength=len(texts))
