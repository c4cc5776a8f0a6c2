"""Time-versioned data: validity ranges, point-in-time lookups and latest versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_ranges(
    observations: DataFrame,
    key: list[str],
    day: str,
    value: str,
    tiebreak: list[str] | None = None,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Compress dated observations into inclusive `[start, end]` ranges per key.

    One observation is kept per key and day: the greatest by `tiebreak`, then by
    value.  In day order, the first kept day and each day whose value differs
    from the previous kept day start a range; a range ends the day before the
    next one starts, and the last range is open (NULL end).  Ranges of a key
    never overlap and adjacent ranges differ in value.

    The per-day reduction is an aggregate with a map-side partial step, so a
    key with very many observations is reduced to at most one row per day
    before the window shuffles by key.
    """
    tiebreak = tiebreak or []
    pick = F.max(F.struct(*[F.col(c) for c in tiebreak], F.col(value).alias("_value")))
    per_day = observations.groupBy(*key, day).agg(pick.alias("_pick")).select(
        *key, F.col(day), F.col("_pick._value").alias(value)
    )
    w = Window.partitionBy(*key).orderBy(day)
    changes = per_day.withColumn("_prev", F.lag(value).over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(value))
    )
    return changes.select(
        *key,
        F.col(value),
        F.col(day).alias(start),
        F.date_sub(F.lead(day).over(w), 1).alias(end),
    )


def as_of_join(
    events: DataFrame,
    ranges: DataFrame,
    on: list[str],
    at: str,
    start: str = "start_date",
    end: str = "end_date",
    how: str = "left",
) -> DataFrame:
    """Match each event to the range of the same key in force at `at`.

    `start <= at <= end`, a NULL end being open.  The equality keys stay in the
    join condition so Spark plans a hash or sort-merge join; the per-key work
    is events times versions, and versions per key are bounded by the days the
    history spans.  With `how="left"` every event is kept and gets NULLs when no
    range is in force (or `at` is NULL).  Columns of `ranges` other than the
    keys must not clash with those of `events`.
    """
    r = ranges.alias("_r")
    e = events.alias("_e")
    cond = [F.col(f"_e.{k}") == F.col(f"_r.{k}") for k in on]
    cond.append(F.col(f"_r.{start}") <= F.col(f"_e.{at}"))
    cond.append(F.col(f"_r.{end}").isNull() | (F.col(f"_e.{at}") <= F.col(f"_r.{end}")))
    cols = [F.col(f"_e.{c}") for c in events.columns]
    cols += [F.col(f"_r.{c}") for c in ranges.columns if c not in on]
    return e.join(r, cond, how).select(*cols)


def latest_by_key(df: DataFrame, key: list[str], order: Column | str) -> DataFrame:
    """The row with the greatest `order` per key (e.g. the last delivered version).

    A `max_by` aggregate: partial results combine map-side, so a hot key costs
    one row per task before the shuffle, never a whole group in one place.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), order_col)
    return df.groupBy(*key).agg(latest.alias("_row")).select(
        *key, *[F.col(f"_row.{c}").alias(c) for c in rest]
    )
