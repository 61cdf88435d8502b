"""The input contract for document operators, and helpers to join their results to the input.

A document is a row with an integer ``doc_id`` and a ``text``. Operators work on narrow intermediate
tables and join their results to the input last, so the text is shuffled only if the caller uses it
downstream. They scan the input more than once, so it should be materialized. All operators follow
these rules:

* Each input row produces one output row with all its columns. A result column overwrites an input
  column of the same name; no other names are reserved.
* A null text has no words and no lines, and stays null.
* Documents are ordered by ascending id, with nulls last.
* Rows with the same id and text are one document and get the same results. Rows with the same id
  but different texts are separate documents, ordered by text hash.
* Words, lines and n-grams are compared by 64-bit hash, unless an operator states otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm.spreading import with_exclusive_prefix_sum
from cupel.operators.skew import build_largest_keys_filter
from cupel.settings import HOT_KEY_ROWS
from cupel.sources.scratch import temporary_tables

KEY_COLUMNS = ["id", "variant"]

NULL_ID_SENTINEL = 2**63 - 1

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def key_columns(extra_keys: Sequence[Column] = ()) -> list[Column]:
    """Build :data:`KEY_COLUMNS`. ``extra_keys`` are columns besides text that affect the result."""
    extra_hashes = [xxhash64(column) for column in extra_keys]
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(col("text").cast("string"), *extra_hashes).alias("variant"),
    ]


def sanitize_text(text: Column) -> Column:
    """Replace invalid UTF-8 and convert null to an empty string, so tasks can decode the text."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_keyed_texts(docs: DataFrame, **extra_keys: Column) -> DataFrame:
    """Select :data:`KEY_COLUMNS`, the text cleaned by :func:`sanitize_text`, and ``extra_keys``."""
    return docs.select(
        *key_columns(list(extra_keys.values())),
        sanitize_text(col("text")).alias("text"),
        *[column.alias(name) for name, column in extra_keys.items()],
    )


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    result_columns: Mapping[str, Column | str],
    extra_keys: Sequence[Column] = (),
    *,
    numbered: bool = False,
) -> DataFrame:
    """Add ``result_columns`` to the documents, overwriting input columns of the same name.

    ``annotations_df`` must be unique on :data:`KEY_COLUMNS`. Result expressions may reference its
    columns, which are null for unmatched documents, and the input row as the struct ``doc``. If
    ``numbered`` is true, they may also reference ``repeat_no``, the zero-based row number within
    each key; ``annotations_df`` must then include each key's row ``count``.
    """
    keyed_df = docs.select(struct("*").alias("doc"), *key_columns(extra_keys))
    joined_df = (
        _join_with_row_numbers(keyed_df, annotations_df)
        if numbered
        else keyed_df.join(annotations_df, KEY_COLUMNS, "left")
    )
    columns = {name.lower(): col("doc")[name].alias(name) for name in docs.columns}
    for name, expr in result_columns.items():
        columns[name] = (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
    return joined_df.select(*columns.values())


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text.cast("string"), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based line numbers from the text."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a single-element array so the text is split once, not once per kept line.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(array_size(line_numbers) > 0, filtered_text).otherwise(text)


def _join_with_row_numbers(keyed_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join the annotations and number the rows within each key as ``repeat_no``.

    Hot keys with too many rows for one task use a distributed prefix sum, and the rest a window.
    Malformed input often produces such a key, from rows that are null in every column.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(*KEY_COLUMNS)) - 1
    )
    is_hot_key = build_largest_keys_filter(
        annotations_df.where(col("count") > HOT_KEY_ROWS.value(keyed_df.sparkSession)),
        KEY_COLUMNS,
    )
    regular_df = keyed_df if is_hot_key is None else keyed_df.where(~is_hot_key)
    joined_df = regular_df.join(annotations_df, KEY_COLUMNS, "left").withColumn(
        "repeat_no", row_number
    )
    if is_hot_key is None:
        return joined_df
    with temporary_tables() as store:
        helper_columns = {"serial": monotonically_increasing_id(), "one": lit(1)}
        hot_df = store(keyed_df.where(is_hot_key).withColumns(helper_columns))
        hot_df = with_exclusive_prefix_sum(
            hot_df, KEY_COLUMNS, ["serial"], "one", "repeat_no"
        ).drop(*helper_columns)
    # Safe to broadcast: the filter matches a bounded number of keys, each with one annotation row.
    return joined_df.unionByName(
        hot_df.join(broadcast(annotations_df.where(is_hot_key)), KEY_COLUMNS, "left")
    )
