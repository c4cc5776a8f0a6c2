"""Typed values out of raw feed text.

Every feed column arrives as text.  These expressions type it leniently: a
value that does not have the expected shape becomes NULL instead of failing
the job, which matters because Spark runs with ANSI casts.  All of them are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with a calendar day written as YYYY-MM-DD.
DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# An instant written as day and time; the ISO form with T and Z and a bare
# day (midnight) are rewritten to it first.
DAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An unsigned decimal number such as 9, 9.9 or 19.99.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(text: Column | str) -> Column:
    """The date that `text` starts with, or NULL.

    `2024-03-05 10:11:12`, `2024-03-05T10:11:12Z` and `2024-03-05` all give
    2024-03-05; `unknown`, `Coming soon` and impossible days such as
    `2024-02-30` give NULL.
    """
    t = _col(text)
    # The guard leaves exactly `dddd-dd-dd`, which the cast reads as a day or,
    # for impossible days, NULL.
    return F.when(t.rlike(DAY_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def timestamp_text(text: Column | str) -> Column:
    """The accepted spellings of an instant rewritten to `YYYY-MM-DD HH:MM:SS`, else NULL.

    `YYYY-MM-DDTHH:MM:SSZ` loses its T and Z and a bare day becomes midnight.
    Other text is NULL.  Kept separate from `parse_timestamp_text` so a
    query can compute it once per row in its own projection.
    """
    t = _col(text)
    n = F.length(t)
    normal = (
        F.when((n == 19) & (F.substring(t, 11, 1) == " "), t)
        .when(
            (n == 20) & (F.substring(t, 11, 1) == "T") & (F.substring(t, 20, 1) == "Z"),
            F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)),
        )
        .when(n == 10, F.concat(t, F.lit(" 00:00:00")))
    )
    return F.when(normal.rlike(DAY_TIME), normal)


def parse_timestamp_text(normal: Column | str) -> Column:
    """A zone-less timestamp from `YYYY-MM-DD HH:MM:SS` text (see `timestamp_text`).

    Impossible days and times (2024-02-30, 25:00:00) give NULL.
    """
    return _col(normal).try_cast("timestamp_ntz")


def wall_clock_time(text: Column | str) -> Column:
    """A zone-less timestamp from one of the three accepted spellings, else NULL."""
    return parse_timestamp_text(timestamp_text(text))


def plain_decimal(text: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A money amount written as a plain decimal (`9.9` equals `9.90`).

    Currency signs, empty text and words such as `N/A` give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def whole_number(text: Column | str) -> Column:
    """A 64-bit id from digits, after trimming spaces; anything else is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def prefix_before(text: Column | str, sep: str = "_") -> Column:
    """The text before the first `sep` (all of it when `sep` is absent)."""
    return F.substring_index(_col(text), sep, 1)
