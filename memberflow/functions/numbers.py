"""Strict conversion of number text to integer types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# After trimming, a number is an optional minus sign and ASCII digits.
STRICT_DIGITS = r"^-?[0-9]+\z"
BLANKS = " \t"


def strict_integer(text: Column, data_type: T.DataType) -> Column:
    """The value of number text in ``data_type``, or NULL when it does not convert.

    Surrounding blanks are trimmed; what remains must be an optional minus
    sign and ASCII digits within the type's range.  ``12.0``, ``1e3``,
    ``0x1F``, ``n/a`` and non-ASCII digits do not convert.  Callers tell a
    failed conversion from a NULL input by checking the input for NULL.
    """
    t = F.trim(text, F.lit(BLANKS))
    return F.when(t.rlike(STRICT_DIGITS), t.try_cast(data_type))
