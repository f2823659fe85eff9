"""Running totals in arrival order without funnelling a group into one task.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so one hot key (a backfill object, a busy relay, or the whole table
when there is no key) would serialize the job.  Here the order column is cut
into fixed-width ranges ("buckets"):

1. a partial aggregate gives each (key, bucket) its sums; it is small and
   combines map-side, so hot keys cost nothing extra;
2. the same is done once more over the buckets, since order values that lie far
   apart give a key many of them, and a window over that small table turns the
   sums into offsets;
3. each row adds its bucket's offset to a running sum taken inside its
   (key, bucket) window, which holds at most ``bucket_width`` rows of a key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key per bucket when order values are dense and unique.
DEFAULT_BUCKET_WIDTH = 1 << 17
# Rows that a task should sort or group at once.
TASK_ROWS = 1 << 19


def in_small_tasks(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns``, about ``TASK_ROWS`` rows to a task; with no
    more rows than that, it stays as it is.

    Spark sizes its tasks by compressed bytes.  Flow rows compress so well that one
    such task may hold many millions of them, which then take gigabytes of memory.
    """
    tasks = math.ceil(df.count() / TASK_ROWS)
    if tasks <= 1:
        return df
    # With fewer tasks than usual, Spark would deal the rows out again for a join.
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, usual), *columns)


def running_totals(df: DataFrame, keys: list[str], order_col: str,
                   values: dict[str, Column], bucket_width: int = DEFAULT_BUCKET_WIDTH,
                   with_totals: bool = False, levels: int = 2) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``order_col`` order.

    ``values`` maps output names to numeric expressions over ``df``.  The
    order column must be integral and unique within a key.  With
    ``with_totals`` each row also gets the group's grand totals as
    ``<name>_total``.  ``keys`` may be empty for one global sequence.
    """
    names = list(values)
    bucket = F.expr(f"`{order_col}` div {int(bucket_width)}")
    # A struct equals another one with the same NULL fields, so NULL keys need no
    # join of their own, and the join and the window share one shuffle.
    staged = df.select("*", *[values[n].cast("bigint").alias(f"_v_{n}") for n in names],
                       F.struct(*keys, bucket.alias("_bucket")).alias("_group"))
    rows = in_small_tasks(staged, "_group")
    partial = (staged.groupBy("_group")
               .agg(*[F.coalesce(F.sum(f"_v_{n}"), F.lit(0)).alias(f"_p_{n}") for n in names])
               .select("_group.*", *[f"_p_{n}" for n in names]))
    if levels > 1:
        sums = running_totals(partial, keys, "_bucket", {f"_r_{n}": F.col(f"_p_{n}") for n in names},
                              bucket_width, with_totals, levels - 1)
    else:
        by_key = Window.partitionBy(*keys)
        so_far = by_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = partial.select("*", *[F.sum(f"_p_{n}").over(so_far).alias(f"_r_{n}") for n in names])
        if with_totals:
            sums = sums.select("*", *[F.sum(f"_p_{n}").over(by_key).alias(f"_r_{n}_total")
                                      for n in names])
    offsets = [(F.col(f"_r_{n}") - F.col(f"_p_{n}")).alias(f"_o_{n}") for n in names]
    if with_totals:
        offsets += [F.col(f"_r_{n}_total").alias(f"_t_{n}") for n in names]
    joined = rows.join(sums.select(F.struct(*keys, "_bucket").alias("_group"), *offsets), "_group")
    within = (Window.partitionBy("_group").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = [F.col(c) for c in df.columns]
    out += [(F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(within)).alias(n) for n in names]
    if with_totals:
        out += [F.col(f"_t_{n}").alias(f"{n}_total") for n in names]
    return joined.select(*out)


def sequence_numbers(df: DataFrame, keys: list[str], order_col: str, name: str = "k",
                     bucket_width: int = DEFAULT_BUCKET_WIDTH,
                     with_totals: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key group in
    ``order_col`` order (and ``<name>_total``, the group's size, on request)."""
    out = running_totals(df, keys, order_col, {name: F.lit(1)}, bucket_width, with_totals)
    return out.withColumn(name, F.col(name) - 1)
