"""Node inventory views: running nodes, spot nodes, pool addresses, pool CPU, discovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.alignment import counter_rate
from tidemark.operators.selection import as_utc

CAPACITY_TYPE = "karpenter.sh/capacity-type"
INSTANCE_TYPE = "node.kubernetes.io/instance-type"
ZONE = "topology.kubernetes.io/zone"
NODEPOOL = "karpenter.sh/nodepool"
ROLE = "role"
HOSTNAME = "kubernetes.io/hostname"
STALENESS = dt.timedelta(hours=12)
NODE_EXPORTER_PORT = 9100


def _label(key: str):
    return F.try_element_at(F.col("labels"), F.lit(key))


def latest_snapshots(inventory: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The latest snapshot of each node at or before ``as_of`` (all time when None).

    Equal snapshot times keep the row whose instance type, then zone, is
    greatest (missing lowest).  ``max_by`` combines map-side, so a node with
    many snapshots costs one row per task before the shuffle.
    """
    rows = inventory if as_of is None else inventory.filter(F.col("seen_at") <= F.lit(as_utc(as_of)))
    order = F.struct(F.col("seen_at"), _label(INSTANCE_TYPE), _label(ZONE))
    return (
        rows.groupBy("node_name")
        .agg(F.max_by(F.struct("labels", "internal_ip", "seen_at"), order).alias("s"))
        .select("node_name", "s.labels", "s.internal_ip", "s.seen_at")
    )


def running_nodes(inventory: DataFrame, as_of: dt.datetime, staleness: dt.timedelta = STALENESS) -> DataFrame:
    """Nodes whose latest snapshot at or before ``as_of`` is newer than ``as_of - staleness``."""
    as_of = as_utc(as_of)
    return latest_snapshots(inventory, as_of).filter(F.col("seen_at") > F.lit(as_of - staleness))


def spot_nodes(inventory: DataFrame, as_of: dt.datetime, staleness: dt.timedelta = STALENESS) -> DataFrame:
    """Running nodes labelled exactly ``spot`` with a non-empty instance type and zone."""
    running = running_nodes(inventory, as_of, staleness)
    ok = (
        (_label(CAPACITY_TYPE) == F.lit("spot"))
        & (F.coalesce(_label(INSTANCE_TYPE), F.lit("")) != F.lit(""))
        & (F.coalesce(_label(ZONE), F.lit("")) != F.lit(""))
    )
    return running.filter(ok).select(
        "node_name", _label(INSTANCE_TYPE).alias("instance_type"), _label(ZONE).alias("zone")
    )


def pool_addresses(
    inventory: DataFrame, as_of: dt.datetime, pool: str = "spot-worker", staleness: dt.timedelta = STALENESS
) -> DataFrame:
    """Distinct trimmed, non-empty internal addresses of the pool's running nodes within the window."""
    as_of = as_utc(as_of)
    members = running_nodes(inventory, as_of, staleness).filter(_label(NODEPOOL) == F.lit(pool)).select("node_name")
    ip = F.trim(F.col("internal_ip"))
    recent = inventory.filter(
        (F.col("seen_at") > F.lit(as_of - staleness)) & (F.col("seen_at") <= F.lit(as_of))
    ).select("node_name", ip.alias("internal_ip"))
    recent = recent.filter(F.col("internal_ip").isNotNull() & (F.col("internal_ip") != ""))
    return recent.join(members, "node_name", "left_semi").distinct()


def busy_cpu_rates(
    clean: DataFrame, start: dt.datetime, end: dt.datetime, step: dt.timedelta, range_: dt.timedelta
) -> DataFrame:
    """Per-series rates of non-idle node CPU time, with the ``instance`` label carried."""
    busy = clean.filter(label_or_empty("labels", "mode") != F.lit("idle"))
    return counter_rate(
        busy, "node_cpu_seconds_total", start, end, step, range_, carry={"instance": label_or_empty("labels", "instance")}
    )


def pool_cpu(
    clean: DataFrame,
    inventory: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    as_of: dt.datetime,
    pool: str = "spot-worker",
    step: dt.timedelta = dt.timedelta(minutes=5),
    range_: dt.timedelta = dt.timedelta(minutes=5),
    staleness: dt.timedelta = STALENESS,
) -> DataFrame:
    """Busy cores of a pool at each step, summed over its nodes' exporters.

    A pool without any address falls back to the sum over all nodes and
    says so in ``used_fallback``.
    """
    rates = busy_cpu_rates(clean, start, end, step, range_)
    addresses = pool_addresses(inventory, as_of, pool, staleness).select(
        F.concat(F.col("internal_ip"), F.lit(f":{NODE_EXPORTER_PORT}")).alias("instance")
    ).distinct()
    has_addresses = addresses.limit(1).count() > 0
    if has_addresses:
        picked = rates.join(addresses, "instance", "left_semi")
    else:
        picked = rates
    summed = picked.groupBy("ts").agg(F.sum("rate").alias("cores"))
    return summed.select(F.lit(pool).alias("pool"), "ts", "cores", F.lit(not has_addresses).alias("used_fallback"))


def exporter_instance(hostname: Column) -> Column:
    """The exporter address of a host: ``ip-10-0-19-1`` gives ``10.0.19.1:9100``, any other name itself with the port."""
    address = F.regexp_replace(hostname, r"^ip-([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+)\z", "$1.$2.$3.$4")
    return F.when(hostname != "", F.concat(address, F.lit(f":{NODE_EXPORTER_PORT}")))


def worker_instances(inventory: DataFrame, as_of: dt.datetime, staleness: dt.timedelta = STALENESS) -> DataFrame:
    """``(instance, n_nodes)`` of running worker nodes, the instance derived from the hostname label."""
    workers = running_nodes(inventory, as_of, staleness).filter(_label(ROLE) == F.lit("worker"))
    named = workers.select(exporter_instance(_label(HOSTNAME)).alias("instance")).filter(F.col("instance").isNotNull())
    return named.groupBy("instance").agg(F.count("*").alias("n_nodes"))


def label_join(
    clean: DataFrame,
    inventory: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    as_of: dt.datetime,
    step: dt.timedelta = dt.timedelta(minutes=5),
    range_: dt.timedelta = dt.timedelta(minutes=5),
    staleness: dt.timedelta = STALENESS,
) -> DataFrame:
    """Busy cores per worker instance: counter rates joined many-to-one to node labels.

    An instance claimed by several nodes is ambiguous; it gives no rows and
    is listed by :func:`label_join_conflicts`.
    """
    rates = busy_cpu_rates(clean, start, end, step, range_)
    unique = worker_instances(inventory, as_of, staleness).filter(F.col("n_nodes") == 1)
    matched = rates.join(unique.select("instance"), "instance")
    return matched.groupBy("instance", "ts").agg(F.sum("rate").alias("cores"))


def label_join_conflicts(inventory: DataFrame, as_of: dt.datetime, staleness: dt.timedelta = STALENESS) -> DataFrame:
    """Instances whose label side matches more than one running worker node."""
    return worker_instances(inventory, as_of, staleness).filter(F.col("n_nodes") > 1)


def container_discovery(
    targets: DataFrame, clean: DataFrame, now: dt.datetime, lookback: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Each target's first candidate container, in list order, with a live CPU series in its namespace.

    Names compare exactly.  Targets with no live candidate get ``""``.
    """
    now = as_utc(now)
    live = (
        clean.filter(
            (F.col("metric") == "container_cpu_usage_seconds_total")
            & (F.col("ts") > F.lit(now - lookback))
            & (F.col("ts") <= F.lit(now))
        )
        .select(
            label_or_empty("labels", "namespace").alias("namespace"),
            label_or_empty("labels", "container").alias("container"),
        )
        .distinct()
    )
    candidates = targets.select("label", "namespace", F.posexplode("candidates").alias("pos", "container"))
    hits = candidates.join(live, ["namespace", "container"], "left_semi")
    first = hits.groupBy("label").agg(F.min_by("container", "pos").alias("container"))
    return targets.join(first, "label", "left").select(
        "label", "namespace", F.coalesce("container", F.lit("")).alias("container"), "report_group"
    )
