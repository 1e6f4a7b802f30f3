"""How much of each workload runs on spot nodes that the cloud may take back at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.nodes import CAPACITY_TYPE, INSTANCE_TYPE, STALENESS, ZONE

MEMORY_METRIC = "container_memory_working_set_bytes"
NOT_WORKLOADS = ("", "POD")
HOUR_US = 3_600_000_000


def hourly_spot_nodes(inventory: DataFrame, staleness: dt.timedelta = STALENESS) -> DataFrame:
    """The spot nodes running at the end of each hour: ``hour`` (its start), ``node``, ``instance_type``, ``zone``.

    Every snapshot stands for the hours that end before it is stale; of several the latest counts.
    """
    seen, fresh = F.unix_micros("seen_at"), int(staleness.total_seconds() * 1_000_000)
    first = seen + F.pmod(-seen, F.lit(HOUR_US))
    ends = F.when(first < seen + fresh, F.sequence(first, seen + F.lit(fresh - 1), F.lit(HOUR_US)))
    capacity, kind, zone = (F.try_element_at("labels", F.lit(key)) for key in (CAPACITY_TYPE, INSTANCE_TYPE, ZONE))
    snapshots = inventory.select(
        F.col("node_name").alias("node"), F.explode(ends).alias("end"),
        F.struct("seen_at", kind.alias("instance_type"), zone.alias("zone"), capacity.alias("capacity")).alias("snapshot"),
    )
    latest = snapshots.groupBy("node", "end").agg(F.max("snapshot").alias("s")).where("s.capacity = 'spot'")
    named = latest.where("s.instance_type != '' and s.zone != ''")
    return named.select(F.timestamp_micros(F.col("end") - HOUR_US).alias("hour"), "node", "s.instance_type", "s.zone")


def spot_exposure(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pods of each workload per hour, and how many of them the worst loss of one spot pool would take down.

    A spot pool is all spot nodes of one instance type and zone. A pod runs in every hour that has a memory sample of
    it, on the node that its latest sample names. Of equally bad pools the first by type and zone is named.
    """
    pod = ["namespace", "workload", "pod"]
    labels = [label_or_empty("labels", key).alias(name) for key, name in zip(("namespace", "container", "pod"), pod, strict=True)]
    seen = samples.where(F.col("metric") == MEMORY_METRIC).select(
        F.date_trunc("hour", "ts").alias("hour"), *labels, "ts", label_or_empty("labels", "node").alias("node")
    )
    seen = seen.where((F.col("pod") != "") & ~F.col("workload").isin(*NOT_WORKLOADS))
    placed = seen.groupBy("hour", *pod).agg(F.max(F.struct("ts", "node"))["node"].alias("node"))
    pools = placed.join(hourly_spot_nodes(inventory), ["hour", "node"], "left")
    pools = pools.groupBy("hour", "namespace", "workload", "instance_type", "zone").agg(F.count("*").alias("n"))
    spot = F.col("instance_type").isNotNull()
    worst = F.min(F.when(spot, F.struct((-F.col("n")).alias("loss"), "instance_type", "zone")))
    found = pools.groupBy("hour", "namespace", "workload").agg(
        F.sum("n").alias("n_pods"), F.coalesce(F.sum(F.when(spot, F.col("n"))), F.lit(0)).alias("n_spot_pods"), worst.alias("worst")
    )
    at_risk = F.coalesce(-F.col("worst.loss"), F.lit(0))
    return found.select(
        "hour", "namespace", "workload", "n_pods", "n_spot_pods", "worst.instance_type", "worst.zone",
        at_risk.alias("pods_at_risk"), (at_risk / F.col("n_pods")).alias("share_at_risk"),
    )
