"""What spot capacity has cost up to any moment, and who used it.

Every price change carries what one node of its type and zone has cost since the first known price. The cost of an
interval is then the difference between its two ends, each of which looks up one price, however often prices change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.nodes import CAPACITY_TYPE, INSTANCE_TYPE, ZONE, latest_snapshots
from tidemark.operators.pricing import DAY_US, merged_usage, usable_spot_prices, with_next_price_time
from tidemark.operators.selection import as_utc

MARKET = ["instance_type", "zone"]
HOUR_US = 3.6e9


def _day(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(DAY_US)).cast("long").alias("day")


def running_costs(prices: DataFrame) -> DataFrame:
    """Each price change of a market with ``price``: its time ``at`` and ``price_usd``, what was ``paid`` by then, and the time ``since`` which prices are known.

    Totals are summed within each day and then over days, so that no market has to pass through one task.
    """
    changes = with_next_price_time(prices).select(
        *MARKET, "price_usd", F.unix_micros("ts").alias("at"), F.unix_micros("next_ts").alias("until")
    )
    cost = F.col("price_usd") * (F.coalesce("until", "at") - F.col("at")) / HOUR_US
    changes = changes.select("*", _day("at"), cost.alias("cost"))
    in_day = Window.partitionBy(*MARKET, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*MARKET).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy(*MARKET, "day").agg(F.sum("cost").alias("cost"), F.min("at").alias("first"))
    days = days.select(
        *MARKET, "day", F.coalesce(F.sum("cost").over(earlier), F.lit(0.0)).alias("before"),
        F.min("first").over(Window.partitionBy(*MARKET)).alias("since"),
    )
    changes = changes.withColumn("within", F.coalesce(F.sum("cost").over(in_day), F.lit(0.0))).join(days, [*MARKET, "day"])
    price = F.struct("at", "price_usd", (F.col("before") + F.col("within")).alias("paid"), "since")
    return changes.select(*MARKET, "day", "at", price.alias("price"))


def costs_at(points: DataFrame, costs: DataFrame) -> DataFrame:
    """Adds to each point (a market and ``at`` in microseconds) what was ``paid`` by then and for how many ``priced_us``.

    Both are 0 before a market's first price and for an unknown market.
    """
    asked = points.select(*MARKET, _day("at"), "at", F.struct(*points.columns).alias("point"))
    events = costs.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*MARKET, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy(*MARKET).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*MARKET, "day").agg(F.max("price").alias("price"))
    days = days.select(*MARKET, "day", F.last("price", ignorenulls=True).over(by_day).alias("carried"))
    found = events.withColumn("latest", F.last("price", ignorenulls=True).over(so_far)).where(F.col("point").isNotNull())
    found = found.join(days, [*MARKET, "day"], "left").select("point.*", F.coalesce("latest", "carried").alias("price"))
    paid = F.col("price.paid") + F.col("price.price_usd") * (F.col("at") - F.col("price.at")) / HOUR_US
    return found.select(
        *points.columns,
        F.coalesce(paid, F.lit(0.0)).alias("paid"),
        F.coalesce(F.col("at") - F.col("price.since"), F.lit(0)).alias("priced_us"),
    )


def interval_costs(intervals: DataFrame, keys: list[str], history: DataFrame) -> DataFrame:
    """Sums over the intervals ``[s, e)`` of each key: ``used_us``, ``priced_us`` under a spot price, and their ``spot_usd``."""
    ends = F.array(F.struct(F.col("s").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("e").alias("at"), F.lit(1).alias("sign")))
    points = intervals.select(*keys, *MARKET, F.inline(ends))
    return costs_at(points, running_costs(usable_spot_prices(history))).groupBy(*keys).agg(
        F.sum(F.col("sign") * F.col("at")).alias("used_us"),
        F.sum(F.col("sign") * F.col("priced_us")).alias("priced_us"),
        F.sum(F.col("sign") * F.col("paid")).alias("spot_usd"),
    )


def _node_kinds(inventory: DataFrame) -> DataFrame:
    names = {"instance_type": INSTANCE_TYPE, "zone": ZONE, "capacity": CAPACITY_TYPE}
    labels = [F.try_element_at("labels", F.lit(key)).alias(name) for name, key in names.items()]
    return latest_snapshots(inventory).select("node_name", *labels)


def spot_savings(
    usage: DataFrame, inventory: DataFrame, history: DataFrame, catalog: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Saved dollars per node: (on-demand price - spot price in force) × hours used.

    Each spot price holds until the next price of the same type and zone. Hours without a spot price in force or
    without an on-demand price are reported as unpriced.
    """
    kinds = _node_kinds(inventory).drop("capacity")
    used = interval_costs(merged_usage(usage, start, end).join(kinds, "node_name", "left"), ["node_name"], history)
    ondemand = catalog.select("instance_type", F.col("price_usd").alias("ondemand_usd"))
    nodes = usage.select("node_name").distinct().join(kinds, "node_name", "left").join(used, "node_name", "left")
    nodes = nodes.join(ondemand, "instance_type", "left")
    known = F.col("ondemand_usd").isNotNull()
    used_us = F.coalesce("used_us", F.lit(0))
    priced_us = F.when(known, F.coalesce("priced_us", F.lit(0))).otherwise(0)
    saved = F.col("ondemand_usd") * priced_us / HOUR_US - F.coalesce("spot_usd", F.lit(0.0))
    return nodes.select(
        "node_name", *MARKET, (used_us / HOUR_US).alias("used_hours"), (priced_us / HOUR_US).alias("priced_hours"),
        ((used_us - priced_us) / HOUR_US).alias("unpriced_hours"), F.coalesce(saved, F.lit(0.0)).alias("savings_usd"),
    )


def node_day_costs(
    usage: DataFrame, inventory: DataFrame, history: DataFrame, catalog: DataFrame, start: dt.datetime, end: dt.datetime, zone: str
) -> DataFrame:
    """``cost_usd`` of each node on each local date it was used.

    Spot nodes cost the spot price in force, and the on-demand price while there is none; other nodes cost the on-demand
    price. Without any price they cost nothing.
    """
    first, last = (F.to_date(F.from_utc_timestamp(F.timestamp_micros(at), zone)) for at in (F.col("s"), F.col("e") - 1))
    midnight = F.unix_micros(F.to_utc_timestamp(F.col("date").cast("timestamp"), zone))
    following = F.unix_micros(F.to_utc_timestamp(F.date_add("date", 1).cast("timestamp"), zone))
    runs = merged_usage(usage, start, end).withColumn("date", F.explode(F.sequence(first, last)))
    runs = runs.withColumn("s", F.greatest("s", midnight)).withColumn("e", F.least("e", following))
    kinds = _node_kinds(inventory)
    used = interval_costs(runs.join(kinds, "node_name", "left"), ["node_name", "date"], history)
    ondemand = catalog.select("instance_type", F.col("price_usd").alias("ondemand_usd"))
    used = used.join(kinds, "node_name", "left").join(ondemand, "instance_type", "left")
    spot = F.coalesce(F.col("capacity") == "spot", F.lit(False))
    rest = F.when(spot, F.col("used_us") - F.col("priced_us")).otherwise(F.col("used_us"))
    cost = F.when(spot, F.col("spot_usd")).otherwise(0.0) + F.coalesce("ondemand_usd", F.lit(0.0)) * rest / HOUR_US
    return used.select("node_name", "date", cost.alias("cost_usd"))


def cpu_seconds(clean: DataFrame, start: dt.datetime, end: dt.datetime, zone: str) -> DataFrame:
    """CPU seconds that each workload used on each node and local date, from its containers' counters.

    A sample adds its rise over the one before, or its whole value after a reset; a series' first sample adds nothing.
    """
    samples = clean.where(
        (F.col("metric") == "container_cpu_usage_seconds_total")
        & F.col("ts").between(F.lit(as_utc(start)), F.lit(as_utc(end)))
        & F.col("value").isNotNull()
        & ~label_or_empty("labels", "container").isin("", "POD")
    )
    before = F.lag("value").over(Window.partitionBy("series_id").orderBy("ts"))
    rise = F.when(F.col("value") >= before, F.col("value") - before).when(before.isNotNull(), F.col("value")).otherwise(0.0)
    names = {"node_name": "node", "namespace": "namespace", "workload": "container"}
    risen = samples.select(
        *(label_or_empty("labels", key).alias(name) for name, key in names.items()),
        F.to_date(F.from_utc_timestamp("ts", zone)).alias("date"), rise.alias("rise"),
    )
    return risen.groupBy(*names, "date").agg(F.sum("rise").alias("cpu_seconds"))


def workload_costs(node_costs: DataFrame, cpu: DataFrame) -> DataFrame:
    """Shares each node's cost of a date among the workloads by the CPU seconds they used there.

    What no workload used goes to a row without namespace and workload, so that all costs are shared out.
    """
    on_node = cpu.withColumn("all", F.sum("cpu_seconds").over(Window.partitionBy("node_name", "date")))
    shared = on_node.join(node_costs, ["node_name", "date"], "left")
    cost = F.coalesce(F.try_divide("cpu_seconds", "all") * F.col("cost_usd"), F.lit(0.0))
    shared = shared.select("date", "namespace", "workload", "cpu_seconds", cost.alias("cost_usd"))
    busy = on_node.where(F.col("all") > 0).select("node_name", "date").distinct()
    idle = node_costs.where(F.col("cost_usd") > 0).join(busy, ["node_name", "date"], "left_anti")
    none = F.lit(None).cast("string")
    idle = idle.select("date", none.alias("namespace"), none.alias("workload"), F.lit(0.0).alias("cpu_seconds"), "cost_usd")
    return shared.union(idle).groupBy("date", "namespace", "workload").agg(
        F.sum("cpu_seconds").alias("cpu_seconds"), F.sum("cost_usd").alias("cost_usd")
    )


def spot_market_report(
    history: DataFrame, catalog: DataFrame, products: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """What each type and zone cost on the spot market over a period, for each core and against the on-demand price.

    ``catalog`` holds the on-demand price of each type and the product it comes from.
    """
    low, high = (int(as_utc(moment).timestamp() * 1e6) for moment in (start, end))
    since = F.greatest(F.unix_micros("ts"), F.lit(low))
    until = F.least(F.coalesce(F.unix_micros("next_ts"), F.lit(high)), F.lit(high))
    held = with_next_price_time(usable_spot_prices(history)).select(*MARKET, "price_usd", (until - since).alias("held_us"))
    markets = held.where("held_us > 0").groupBy(*MARKET).agg(
        (F.sum("held_us") / HOUR_US).alias("priced_hours"),
        (F.sum(F.col("price_usd") * F.col("held_us")) / F.sum("held_us")).alias("mean_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
    )
    count = F.try_element_at("attributes", F.lit("vcpu"))
    cores = F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("int"))
    types = catalog.join(products.select("product_id", F.when(cores > 0, cores).alias("vcpu")), "product_id")
    priced = markets.join(types.select("instance_type", "vcpu", F.col("price_usd").alias("ondemand_usd")), "instance_type", "left")
    return priced.select(
        *MARKET, "priced_hours", "mean_price_usd", "max_price_usd", "vcpu",
        (F.col("mean_price_usd") / F.col("vcpu")).alias("price_per_vcpu"),
        (1 - F.try_divide("mean_price_usd", "ondemand_usd")).alias("discount"),
    )
