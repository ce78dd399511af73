"""Reading typed values out of delivered text, without failing on bad text.

ANSI mode makes a plain cast raise on bad input; these helpers use the
``try_`` forms so a malformed value becomes NULL instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def whole_number(text: Column) -> Column:
    """The text as a BIGINT when it is a whole number, else NULL."""
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast("bigint"))


def parse_date(text: Column, fmt: str = DATE_FORMAT) -> Column:
    """The text as a DATE in ``fmt``, NULL when it does not parse."""
    return F.try_to_date(text, fmt)


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.to_date(F.date_trunc("week", date))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(millis.try_cast("bigint"))
