"""Money text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After removing '$' and ',': optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_money(text: Column | str) -> Column:
    """Price text such as '$1,234.50' as a double; anything else gives NULL.

    Every '$' and ',' is removed first. The remainder must be a plain decimal
    or exponent number, so words ('on request', 'nan', 'inf'), empty text,
    foreign formats ('R1 450') and overflow to infinity become NULL rather
    than NaN or infinity.
    """
    col = F.col(text) if isinstance(text, str) else text
    # Two replacements work on bytes; translate makes a string of every character.
    stripped = F.replace(F.replace(col.cast("string"), F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    value = stripped.try_cast("double")
    finite = (value != F.lit(float("inf"))) & (value != F.lit(float("-inf")))
    return F.when(stripped.rlike(NUMBER_PATTERN) & finite, value)
