"""Parse raw strings into typed values. Malformed input becomes null and never fails a job."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lpad,
    make_date,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from cupel.functions.columns import ColumnOrName, as_column, finite_or_null

# Accepted formats. A plain Spark cast would also accept "NaN", "1d", "0x1p3" or a bare year.
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
_MONTH_YEAR_PATTERN = r"\A(?:0?[1-9]|1[0-2])/(?:\d{2}|\d{4})\z"


@dataclass(frozen=True)
class Parser:
    """Parses a string column as ``sql_type``, ignoring surrounding whitespace.

    Every character in ``ignore`` is removed first. If ``notation`` is given, the remaining string
    must fully match that regular expression.
    """

    sql_type: str
    ignore: str = ""
    notation: str | None = None

    def __call__(self, text: ColumnOrName) -> Column:
        value = as_column(text)
        for character in self.ignore:
            value = replace(value, lit(character))
        if self.notation:
            value = regexp_extract(value, rf"\A\s*({self.notation})\s*\z", 1)
        if self.sql_type == "string":
            return value
        value = value.try_cast(self.sql_type)
        return finite_or_null(value) if self.sql_type == "double" else value


TEXT = Parser("string")
INT = Parser("int")
BIGINT = Parser("bigint")
BOOLEAN = Parser("boolean")
TIMESTAMP = Parser("timestamp_ntz", notation=_ISO_TIMESTAMP_PATTERN)
DOUBLE = Parser("double", notation=_NUMBER_PATTERN)
MONEY = Parser("double", ignore="$,", notation=_NUMBER_PATTERN)
MONEY_OR_PERCENT = Parser("double", ignore="$,%", notation=_NUMBER_PATTERN)
DECIMAL_MONEY = Parser("decimal(18,2)", ignore="$,", notation=_NUMBER_PATTERN)


def month_start(text: ColumnOrName) -> Column:
    """Parse ``2/2026``, ``02/2026`` or ``02/26`` as the first day of the month; null if invalid."""
    text = as_column(text)
    month = substring_index(text, "/", 1)
    year = lpad(substring_index(text, "/", -1), 4, "20")
    first_day = make_date(year.cast("int"), month.cast("int"), lit(1))
    return when(text.rlike(_MONTH_YEAR_PATTERN), first_day)
