"""Monetary sums that do not depend on row order.

Dollar amounts are doubles, so their sum varies with partitioning. Whole cents are integers, which
doubles sum exactly up to 90 trillion dollars, at a fraction of the cost of a wide decimal and
without losing NaN or infinity. Partial sums are therefore kept in cents and rounded only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from cupel.functions.columns import ColumnOrName, as_column

# Anything finer than a millionth of a cent is floating-point noise.
_CENT_ROUNDING_SCALE = 1e6


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to cents, preserving fractional cents but not floating-point noise."""
    return rint(as_column(amount) * (100 * _CENT_ROUNDING_SCALE)) / _CENT_ROUNDING_SCALE


def to_dollars(total_cents: ColumnOrName) -> Column:
    """Convert cents to dollars, rounding half up to a whole cent."""
    return (
        F.round(
            rint(as_column(total_cents) * _CENT_ROUNDING_SCALE) / _CENT_ROUNDING_SCALE
        )
        / 100
    )


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum amounts in cents. Partial sums can be combined before :func:`to_dollars` rounds them."""
    return F.sum(to_cents(amount))


def sum_dollars(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts and round half up to cents. Return null if there are none."""
    return to_dollars(sum_cents(amount))
