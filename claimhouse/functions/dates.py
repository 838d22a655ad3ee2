"""Date parsing for free text. Malformed input never fails a job, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    substring,
    trunc,
    when,
)

UNKNOWN_MONTH = "unknown"

_YEAR = r"((?!0000)\d{4})"
_MONTH_OR_DAY = r"(\d\d?)"
_TIME_OR_END = r"(?=[ T]|\z)"


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` date, allowing surrounding spaces and a trailing time. Return null if invalid.

    The regex rejects partial dates that a plain cast would accept, such as ``2023`` or ``2023-03``.
    """
    text = col(text) if isinstance(text, str) else text
    return when(
        text.rlike(f"^ *{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}{_TIME_OR_END}"),
        text.try_cast("date"),
    )


def parse_date_lenient(text: Column | str) -> Column:
    """Parse a date like :func:`parse_date`, also accepting ``yyyy/M/d`` and day-first ``d-M-yyyy``."""
    from_slashes = regexp_replace(
        text, f"^ *{_YEAR}/{_MONTH_OR_DAY}/{_MONTH_OR_DAY}{_TIME_OR_END}", "$1-$2-$3"
    )
    from_day_first = regexp_replace(
        text, f"^ *{_MONTH_OR_DAY}-{_MONTH_OR_DAY}-{_YEAR}{_TIME_OR_END}", "$3-$2-$1"
    )
    return coalesce(
        parse_date(text), parse_date(from_slashes), parse_date(from_day_first)
    )


def sale_day() -> Column:
    """Return a nested record's parsed sale date as ``sale_day``."""
    return parse_date("sale.sale_date").alias("sale_day")


def sale_month_start() -> Column:
    """Return the first day of a nested record's sale month as ``month_start``."""
    return trunc(sale_day(), "month").alias("month_start")


def month_label(date_col: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, returning ``unknown`` for null."""
    return coalesce(substring(date_col.cast("string"), 1, 7), lit(UNKNOWN_MONTH))
