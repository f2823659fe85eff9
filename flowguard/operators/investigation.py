"""Where to look first among non-compliant flows: scanning sources, steady callers,
dense groups, and address ranges that the whitelist may lack."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.functions.addresses import ipv4_number
from flowguard.operators.compliance import SUBNET_WHITELIST, subnet_compliant, with_cidr_flags
from flowguard.session import fresh_location
from flowguard.sinks.tables import read_table, write_table

SKETCH_BITS = 14  # a sketch's standard error is then 0.8%
WINDOW_HOURS = 24
DAY_MINUTES = 1440
PROPOSED_PERCENT = 5
PREFIX_LENGTHS = range(32, 15, -1)


def violations_between(records: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Non-compliant flows with both addresses."""
    return records.where(~subnet_compliant(whitelist) & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())


def rolling_destinations(records: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                         hours: int = WINDOW_HOURS) -> DataFrame:
    """About how many destinations each source reached with non-compliant flows in the
    ``hours`` that end with each hour in which it was active.

    Every hour of a source is reduced to a sketch of its destinations, and the sketches
    of a window are merged, so no flow is looked at twice.
    """
    hour = F.date_trunc("hour", "start_time")
    hourly = (violations_between(records, whitelist).where("start_time IS NOT NULL").groupBy("src_ip", hour.alias("hour"))
              .agg(F.hll_sketch_agg("dst_ip", SKETCH_BITS).alias("sketch")))
    recent = Window.partitionBy("src_ip").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * (hours - 1), 0)
    return hourly.select("src_ip", "hour", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(recent))
                         .alias("destinations_estimate"))


@F.pandas_udf(T.StructType([T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("gaps", "times")]))
def gaps_within_a_day(minutes: pd.Series, day: pd.Series) -> pd.DataFrame:
    """How often a minute of ``day`` is followed by another at each distance up to a day."""
    out = []
    for some, first in zip(minutes, day * DAY_MINUTES):
        some = np.asarray(some)
        ahead = (some[None, :] - some[some < first + DAY_MINUTES][:, None]).ravel()
        times = np.bincount(ahead[(ahead > 0) & (ahead <= DAY_MINUTES)])
        out.append((np.flatnonzero(times), times[times > 0]))
    return pd.DataFrame(out, columns=["gaps", "times"])


def call_home_pairs(records: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                    least_minutes: int = 5) -> DataFrame:
    """Address pairs with non-compliant flows in ``least_minutes`` different minutes, and the
    interval up to a day at which they recur most often.

    Minutes are compared within a day and the one after it, so a pair that never
    rests is spread over its days.
    """
    pair = ["src_ip", "dst_ip"]
    minute = F.floor(F.unix_micros("start_time") / 60_000_000)
    active = (violations_between(records, whitelist).where("start_time IS NOT NULL")
              .select(*pair, minute.alias("minute")).distinct())
    busy = active.groupBy(*pair).agg(F.count(F.lit(1)).alias("active_minutes")).where(F.col("active_minutes") >= least_minutes)
    own = F.floor(F.col("minute") / DAY_MINUTES)
    days = (active.join(busy.select(*pair), pair).withColumn("day", F.explode(F.array(own, own - 1)))
            .groupBy(*pair, "day").agg(F.collect_list("minute").alias("minutes")))
    found = days.select(*pair, gaps_within_a_day("minutes", "day").alias("found"))
    repeats = (found.select(*pair, F.explode(F.arrays_zip("found.gaps", "found.times")).alias("g"))
               .groupBy(*pair, F.col("g.gaps").alias("gap")).agg(F.sum("g.times").alias("n"))
               .groupBy(*pair).agg(F.max(F.struct("n", (-F.col("gap")).alias("shortest"))).alias("best")))
    return busy.join(repeats, pair, "left").select(
        *pair, "active_minutes", (-F.col("best.shortest")).alias("period_minutes"),
        F.coalesce("best.n", F.lit(0)).alias("repeats"))


def violation_cores(records: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Core number of each address in the graph of non-compliant traffic.

    Each address starts with its number of links.  In each round it takes the largest k
    for which k of its neighbours have k or more, until nothing changes.  Neighbours
    are counted by their number first, so no address gathers all of its own.
    """
    spark = records.sparkSession
    stored = lambda df, name: read_table(spark, write_table(df, fresh_location(spark, name)))
    links = (violations_between(records, whitelist).where("src_ip <> dst_ip")
             .select(F.least("src_ip", "dst_ip").alias("a"), F.greatest("src_ip", "dst_ip").alias("b")).distinct())
    both = stored(links.select(F.explode(F.array(F.struct(F.col("a").alias("address"), F.col("b").alias("other")),
                                                 F.struct(F.col("b").alias("address"), F.col("a").alias("other")))).alias("l"))
                  .select("l.*"), "links")
    counts = stored(both.groupBy("address").agg(F.count(F.lit(1)).alias("links")), "link-counts")
    cores, before = counts.withColumnRenamed("links", "core"), None
    highest = Window.partitionBy("address").orderBy(F.desc("core"))
    while (now := cores.agg(F.sum("core")).first()[0]) != before:
        before = now
        neighbours = both.join(cores.withColumnRenamed("address", "other"), "other").groupBy("address", "core").count()
        reached = neighbours.select("address", F.least("core", F.sum("count").over(highest)).alias("core"))
        cores = stored(reached.groupBy("address").agg(F.max("core").alias("core")), "cores")
    return counts.join(cores, "address").select("address", "links", F.col("core").cast("int").alias("core"))


def range_proposals(records: DataFrame, ranges: DataFrame, least_percent: int = PROPOSED_PERCENT) -> DataFrame:
    """The longest address prefixes that hold ``least_percent`` of all address uses outside
    the whitelisted ``ranges`` (``lo``, ``hi``), without uses in longer proposed ones.

    A prefix can only reach that share if its shortest one does, and few do, so the
    prefixes of all lengths are counted for these alone.
    """
    spark = records.sparkSession
    uses = (records.select(F.explode(F.array("src_ip", "dst_ip")).alias("address"))
            .groupBy(ipv4_number("address").alias("n"), "address").agg(F.count(F.lit(1)).alias("uses")).where("n IS NOT NULL"))
    outside = read_table(spark, write_table(
        with_cidr_flags(uses, ranges, [("address", "listed")]).where("NOT listed").select("n", "uses"),
        fresh_location(spark, "uses-outside")))
    total = outside.agg(F.sum("uses")).first()[0] or 0
    heavy = lambda counted: counted.agg(F.sum("uses").alias("uses")).where(100 * F.col("uses") >= least_percent * total)
    block = F.shiftright("n", 32 - PREFIX_LENGTHS[-1]).alias("block")
    blocks = heavy(outside.groupBy(block)).select("block")
    lengths = F.explode(F.array(*map(F.lit, PREFIX_LENGTHS))).alias("length")
    counted = (outside.select("*", block).join(F.broadcast(blocks), "block").select("n", "uses", lengths)
               .groupBy("length", F.expr("shiftright(n, 32 - length)").alias("prefix")))
    # At most 100 / least_percent rows for each length.
    proposed: list[tuple[int, int, int]] = []
    for length, prefix, inside in sorted(map(tuple, heavy(counted).collect()), reverse=True):
        own = inside - sum(n for p, longer, n in proposed if longer > length and p >> (longer - length) == prefix)
        if 100 * own >= least_percent * total:
            proposed.append((prefix, length, own))
    rows = [(".".join(str(prefix << (32 - length) >> s & 255) for s in (24, 16, 8, 0)) + f"/{length}", n)
            for prefix, length, n in proposed]
    return spark.createDataFrame(rows, "cidr string, uses long")
