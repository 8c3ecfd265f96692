"""Number parsing for text counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, optionally followed by a dot and digits, between white space.
_DECIMAL_TEXT = r"^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*\z"


def int_part(c) -> Column:
    """Integer part of a decimal text after trimming white space, as a 32-bit int.

    ``12.7`` gives 12; thousands separators, words such as ``n/a`` and numbers
    outside the 32-bit range give NULL.
    """
    digits = F.regexp_extract(F.col(c) if isinstance(c, str) else c, _DECIMAL_TEXT, 1)
    return digits.try_cast("int")


def to_int32(c) -> Column:
    """A 64-bit count narrowed to 32 bits; out-of-range values become NULL."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("int")
