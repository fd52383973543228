"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(text: Column | str) -> Column:
    """'YYYY-MM-DD' text as a date; NULL, other shapes and impossible days give NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DATE_TEXT_PATTERN), col.try_cast("date"))


def first_of_month(date: Column | str) -> Column:
    """First day of the date's month."""
    col = F.col(date) if isinstance(date, str) else date
    return F.trunc(col, "month")


def is_weekend(date: Column | str) -> Column:
    """True on Saturday and Sunday (dayofweek: 1 = Sunday, 7 = Saturday)."""
    col = F.col(date) if isinstance(date, str) else date
    return F.dayofweek(col).isin(1, 7)
