"""Rows grouped by idle time, and values as they stood at a given time.

Both work on time slots first, so a key that holds a large share of all rows is
spread over its slots and only a few rows for each slot are ever ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot_start(time_col: str, width: str) -> Column:
    """Start of the slot of ``width``, such as ``"30 minutes"``, that a time lies in."""
    return F.window(time_col, width)["start"]


def period_starts(spans: DataFrame, keys: Sequence[str], first: str, last: str,
                  gap: str | None) -> DataFrame:
    """Add ``period_start``: when the period that a span belongs to began.

    A span runs from ``first`` to ``last``.  One that begins more than ``gap``
    after all earlier spans of its key starts a new period; without ``gap`` a
    key has one period.  Spans should be aggregated rows, such as one for each
    slot no wider than ``gap``, since those of a key are ordered in one task.
    """
    in_order = Window.partitionBy(*keys).orderBy(first, last)
    before = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull()
    if gap:
        begins = begins | (F.col(first) > before + F.expr(f"INTERVAL {gap}"))
    marked = spans.withColumn("_began", F.when(begins, F.col(first)))
    latest = F.last("_began", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.withColumn("period_start", latest).drop("_began")


def with_latest_reading(df: DataFrame, readings: DataFrame, key: str, time_col: str,
                        reading_time: str, tie_breaker: str, value: str,
                        slot: str = "minute") -> DataFrame:
    """Add ``value`` of the latest reading of ``key`` at or before ``time_col``.

    Among readings of one instant the largest ``tie_breaker`` counts; rows with
    no earlier reading get NULL.  Rows and readings of a slot are ordered
    together.  What stood at the start of a slot comes from one row per slot.
    """
    reading = F.struct(F.col(reading_time).alias("at"), F.col(tie_breaker).alias("id"),
                       F.col(value).alias("value"))
    known = readings.where(F.col(reading_time).isNotNull()).select(
        key, F.col(reading_time).alias("_at"), reading.alias("_reading"))
    asked = df.withColumn("_at", F.col(time_col))
    both = (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("_slot", F.date_trunc(slot, "_at")))
    slots = both.groupBy(key, "_slot").agg(F.max("_reading").alias("_newest"))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(key, "_slot",
                           F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    # A reading at the very time of a row counts for it, so the frame takes equal times.
    so_far = (Window.partitionBy(key, "_slot").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    seen = both.withColumn("_seen", F.max("_reading").over(so_far)).where("_reading IS NULL")
    found = F.coalesce("_seen", "_carried")["value"]
    return seen.join(carried, [key, "_slot"], "left").select(*df.columns, found.alias(value))
