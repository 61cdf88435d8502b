"""Helpers for naming and comparing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    equal_null,
    lit,
    trim,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two values or structs differ. Null equals null and NaN equals NaN."""
    return ~equal_null(left, right)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((when(cond, 1).otherwise(0) for cond in conditions), lit(0))


def finite_or_null(col: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(col).cast("double")
    # Referencing the value twice in the condition triggers subexpression elimination, so an
    # expensive expression is evaluated once and reused for the result.
    return when((number > float("-inf")) & (number < float("inf")), number)


def has_text(col: ColumnOrName) -> Column:
    """Return whether the string contains a non-space character; false for null."""
    return coalesce(trim(col) != "", lit(False))
