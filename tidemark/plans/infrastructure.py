"""Jobs over nodes and prices: spot nodes, prices, savings, pool addresses, pool CPU, discovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.gauges import append_pushes, price_gauges, price_pushes, write_price_exposition
from tidemark.operators.nodes import container_discovery, label_join, pool_addresses, pool_cpu, spot_nodes
from tidemark.operators.pricing import ondemand_price_join, spot_price_export, spot_price_join
from tidemark.operators.resample import bucket_mean, gap_fill
from tidemark.operators.running_costs import cpu_seconds, node_day_costs, spot_market_report, spot_savings, workload_costs
from tidemark.operators.segments import NODE_QUANTILES, segment_tag, segmented_quantiles
from tidemark.operators.sizing import node_sizing
from tidemark.plans.defaults import column_span, load_clean, sample_span
from tidemark.plans.grid import CPU_METRIC, NODE_CPU_METRIC
from tidemark.session import checkpointed, scratch_path
from tidemark.sources.catalog import price_catalog_scan
from tidemark.sources.tables import read_table

POOL = "spot-worker"


def inventory_as_of(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The latest snapshot time in the node inventory."""
    _, hi = column_span(read_table(spark, tables_dir, "node_inventory"), "seen_at")
    return hi


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def spot_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot nodes running at the latest inventory snapshot."""
    (inventory,) = _tables(spark, tables_dir, "node_inventory")
    return spot_nodes(inventory, inventory_as_of(spark, tables_dir))


def price_catalog_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly Linux on-demand prices per instance type in the Seoul region."""
    (products,) = _tables(spark, tables_dir, "price_products")
    return price_catalog_scan(products)


def spot_price_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running spot nodes with their current spot price."""
    inventory, history = _tables(spark, tables_dir, "node_inventory", "spot_price_history")
    as_of = inventory_as_of(spark, tables_dir)
    return spot_price_join(spot_nodes(inventory, as_of), history, as_of)


def ondemand_price_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running spot nodes with the on-demand price of their type."""
    inventory, products = _tables(spark, tables_dir, "node_inventory", "price_products")
    as_of = inventory_as_of(spark, tables_dir)
    return ondemand_price_join(spot_nodes(inventory, as_of), price_catalog_scan(products))


def spot_price_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot and on-demand price and the hourly saving of every running spot node; the prices are published."""
    inventory, history, products = _tables(spark, tables_dir, "node_inventory", "spot_price_history", "price_products")
    as_of = inventory_as_of(spark, tables_dir)
    return export_prices(inventory, history, products, as_of, scratch_path(spark, "price-pushes"))


def export_prices(
    inventory: DataFrame, history: DataFrame, products: DataFrame, as_of: dt.datetime, push_log: str
) -> DataFrame:
    """Prices of the running spot nodes, appended to the push log as one PUT; without such nodes nothing is pushed."""
    nodes, catalog = spot_nodes(inventory, as_of), price_catalog_scan(products)
    if not nodes.isEmpty():
        gauges = price_gauges(spot_price_join(nodes, history, as_of), ondemand_price_join(nodes, catalog))
        append_pushes(price_pushes(gauges, as_of), push_log)
    return spot_price_export(nodes, history, catalog, as_of)


def price_gauges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposition lines for node spot and on-demand prices."""
    inventory, history, products = _tables(spark, tables_dir, "node_inventory", "spot_price_history", "price_products")
    as_of = inventory_as_of(spark, tables_dir)
    nodes = spot_nodes(inventory, as_of)
    ondemand = ondemand_price_join(nodes, price_catalog_scan(products))
    gauges = checkpointed(price_gauges(spot_price_join(nodes, history, as_of), ondemand))
    write_price_exposition(gauges, scratch_path(spark, "price-gauges"))
    return gauges


def spot_savings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars saved per node by spot over the sample span."""
    usage, inventory, history, products = _tables(
        spark, tables_dir, "node_usage", "node_inventory", "spot_price_history", "price_products"
    )
    start, end = sample_span(spark, tables_dir)
    return spot_savings(usage, inventory, history, price_catalog_scan(products), start, end)


def workload_costs_job(spark: SparkSession, tables_dir: str, zone: str = "Asia/Seoul") -> DataFrame:
    """What every workload cost on each local date of the sample span."""
    usage, inventory, history, products = _tables(
        spark, tables_dir, "node_usage", "node_inventory", "spot_price_history", "price_products"
    )
    start, end = sample_span(spark, tables_dir)
    costs = node_day_costs(usage, inventory, history, price_catalog_scan(products), start, end, zone)
    return workload_costs(costs, cpu_seconds(load_clean(spark, tables_dir), start, end, zone))


def spot_market_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot prices of every type and zone over the span of the price history."""
    history, products = _tables(spark, tables_dir, "spot_price_history", "price_products")
    start, end = column_span(history, "ts")
    if start is None:
        start = end = inventory_as_of(spark, tables_dir)
    return spot_market_report(history, price_catalog_scan(products), products, start, end)


def pool_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of the spot worker pool's running nodes."""
    (inventory,) = _tables(spark, tables_dir, "node_inventory")
    return pool_addresses(inventory, inventory_as_of(spark, tables_dir), POOL)


def _pool_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    (inventory,) = _tables(spark, tables_dir, "node_inventory")
    start, end = sample_span(spark, tables_dir, [NODE_CPU_METRIC])
    return pool_cpu(load_clean(spark, tables_dir), inventory, start, end, inventory_as_of(spark, tables_dir), POOL)


def pool_cpu_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy cores of the spot worker pool at each five-minute step."""
    return _pool_cpu(spark, tables_dir)


def label_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy cores per worker node through the hostname-derived instance."""
    (inventory,) = _tables(spark, tables_dir, "node_inventory")
    start, end = sample_span(spark, tables_dir, [NODE_CPU_METRIC])
    return label_join(load_clean(spark, tables_dir), inventory, start, end, inventory_as_of(spark, tables_dir))


def pool_quantiles(pool_rows: DataFrame) -> DataFrame:
    """Peak and off-peak p50/p90/p95 of a pool's busy cores, from its filled grid."""
    buckets = bucket_mean(pool_rows.select("pool", "ts", F.col("cores").alias("value")), ["pool"])
    grid = gap_fill(buckets, keys=["pool"])
    return segmented_quantiles(segment_tag(grid), keys=("pool",), quantiles=NODE_QUANTILES)


def node_sizing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended cores and instance tier for the spot worker pool."""
    return node_sizing(pool_quantiles(_pool_cpu(spark, tables_dir)))


def container_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sizing target's live container at the latest container CPU sample."""
    (targets,) = _tables(spark, tables_dir, "workload_targets")
    _, now = sample_span(spark, tables_dir, [CPU_METRIC])
    return container_discovery(targets, load_clean(spark, tables_dir), now)


def label_join_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker instances claimed by more than one running node, which the label join must skip."""
    from tidemark.operators.nodes import label_join_conflicts

    (inventory,) = _tables(spark, tables_dir, "node_inventory")
    return label_join_conflicts(inventory, inventory_as_of(spark, tables_dir))
