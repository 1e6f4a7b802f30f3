"""Spot and on-demand prices for nodes, and the intervals in which nodes are used and prices hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_number
from tidemark.operators.selection import as_utc

SPOT_PRODUCT = "Linux/UNIX"
DAY_US = 86_400_000_000


def usable_spot_prices(history: DataFrame) -> DataFrame:
    """Linux spot prices that parse as numbers (zero counts); one row per (type, zone, ts), higher price kept."""
    rows = history.filter(F.col("product") == F.lit(SPOT_PRODUCT)).select(
        "instance_type", "zone", "ts", parse_number("price").alias("price_usd")
    )
    rows = rows.filter(F.col("price_usd").isNotNull())
    return rows.groupBy("instance_type", "zone", "ts").agg(F.max("price_usd").alias("price_usd"))


def current_spot_prices(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The latest usable price per (instance type, zone) at or before ``as_of``; ties go to the higher price."""
    usable = usable_spot_prices(history).filter(F.col("ts") <= F.lit(as_utc(as_of)))
    return usable.groupBy("instance_type", "zone").agg(
        F.max_by(F.struct("price_usd", "ts"), F.struct("ts", "price_usd")).alias("p")
    ).select("instance_type", "zone", F.col("p.price_usd").alias("price_usd"), F.col("p.ts").alias("price_ts"))


def spot_price_join(nodes: DataFrame, history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Spot nodes with the price of their type and zone in force at ``as_of``; unpriced nodes drop out."""
    prices = current_spot_prices(history, as_of)
    return nodes.join(prices, ["instance_type", "zone"]).select(
        "node_name", "instance_type", "zone", "price_usd", "price_ts"
    )


def ondemand_price_join(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every node with the on-demand price of its type, null when the catalog has none.

    The catalog has one row per instance type, a set bounded by the cloud's
    offering rather than by the data.
    """
    prices = catalog.select("instance_type", "price_usd")
    return nodes.join(prices, "instance_type", "left").select(
        "node_name", "instance_type", "zone", "price_usd"
    )


def spot_price_export(nodes: DataFrame, history: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Spot and on-demand price per running spot node, and the hourly saving when both exist."""
    spot = spot_price_join(nodes, history, as_of).select("node_name", F.col("price_usd").alias("spot_price_usd"))
    ondemand = ondemand_price_join(nodes, catalog).select("node_name", F.col("price_usd").alias("ondemand_price_usd"))
    out = nodes.join(spot, "node_name", "left").join(ondemand, "node_name", "left")
    return out.select(
        "node_name",
        "instance_type",
        "zone",
        "spot_price_usd",
        "ondemand_price_usd",
        (F.col("ondemand_price_usd") - F.col("spot_price_usd")).alias("saving_per_hour"),
    )


def with_next_price_time(prices: DataFrame) -> DataFrame:
    """Each price row with ``next_ts``, the time of the next price of its (type, zone), or null.

    The ordered window runs per (type, zone, UTC day), so a type and zone with
    a large share of the history is spread over many tasks.  The last price of
    a day takes the first price time of the next day that has one, from a
    table of one row per (type, zone, day).
    """
    keys = ["instance_type", "zone"]
    day = F.floor(F.unix_micros("ts") / F.lit(DAY_US)).cast("long")
    rows = prices.withColumn("day", day)
    in_day = rows.withColumn("next_in_day", F.lead("ts").over(Window.partitionBy(*keys, "day").orderBy("ts")))
    firsts = rows.groupBy(*keys, "day").agg(F.min("ts").alias("first_ts"))
    later = firsts.select(
        *keys, "day", F.lead("first_ts").over(Window.partitionBy(*keys).orderBy("day")).alias("next_day_first")
    )
    out = in_day.join(later, [*keys, "day"], "left")
    return out.select(*prices.columns, F.coalesce("next_in_day", "next_day_first").alias("next_ts"))


def merged_usage(usage: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Usage intervals clipped to ``[start, end]``, cut at UTC midnights, repeats collapsed and overlaps merged.

    One row per (node, day, run): the union of a node's usage within each UTC
    day as disjoint ``[s, e)`` microsecond intervals.  Cutting before merging
    gives the same union (day pieces of different days never overlap) and
    lets the ordered window run per (node, day), so a node with very many
    intervals is spread over many tasks.
    """
    start, end = as_utc(start), as_utc(end)
    rows = usage.distinct().filter(F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("started_at")))
    s = F.greatest(F.unix_micros("started_at"), F.lit(int(start.timestamp() * 1e6)))
    e = F.least(F.unix_micros(F.coalesce("ended_at", F.lit(end))), F.lit(int(end.timestamp() * 1e6)))
    rows = rows.select("node_name", s.alias("s"), e.alias("e")).filter(F.col("e") > F.col("s"))
    rows = _day_pieces(rows, "s", "e")
    w = Window.partitionBy("node_name", "day").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("starts_run", reach.isNull() | (F.col("s") > reach))
    rows = rows.withColumn("run", F.sum(F.col("starts_run").cast("int")).over(w))
    return rows.groupBy("node_name", "day", "run").agg(F.min("s").alias("s"), F.max("e").alias("e"))


def _day_pieces(df: DataFrame, s: str, e: str) -> DataFrame:
    """Split ``[s, e)`` (microseconds) at UTC midnights so range joins can equi-join on the day."""
    first = F.floor(F.col(s) / F.lit(DAY_US)).cast("long")
    last = F.floor((F.col(e) - F.lit(1)) / F.lit(DAY_US)).cast("long")
    pieces = df.withColumn("day", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col(s), F.col("day") * F.lit(DAY_US))
    hi = F.least(F.col(e), (F.col("day") + F.lit(1)) * F.lit(DAY_US))
    return pieces.withColumn(s, lo).withColumn(e, hi)
