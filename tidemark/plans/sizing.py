"""The whole sizing job: pod sizes per target and the node pool record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.nodes import container_discovery, pool_cpu
from tidemark.operators.resample import bucket_mean, gap_fill
from tidemark.operators.segments import NODE_QUANTILES, segment_tag, segmented_quantiles
from tidemark.operators.selection import calendar_bounds
from tidemark.operators.sizing import node_sizing, pod_sizing
from tidemark.plans.defaults import load_clean, sample_span
from tidemark.plans.grid import workload_sums
from tidemark.plans.infrastructure import inventory_as_of
from tidemark.session import checkpoint_dir, scratch_path
from tidemark.sources.tables import read_table

REPORT_COLUMNS = [
    "target",
    "report_group",
    "container",
    "resource",
    "p99",
    "recommended_request",
    "recommended_limit",
    "recommended_request_normal",
    "recommended_limit_normal",
    "recommended_cores",
    "recommended_instance",
    "used_segment",
    "match_samples",
    "skipped",
]
NODE_TARGET = "node"


def sizing_report(
    targets: DataFrame,
    clean: DataFrame,
    inventory: DataFrame,
    now: dt.datetime,
    zone: str = "Asia/Seoul",
    lookback_days: int = 7,
    pool: str = "spot-worker",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """One row per (target, resource) with pod sizes, plus the node pool row.

    A target with no live container or no data in the window gets a single
    row with ``resource`` null and a ``skipped`` reason; the others go on.
    Targets are a small configured list with at most one discovered
    container each, and only samples of those containers are turned into
    rates.
    """
    start, end = calendar_bounds(now, zone, lookback_days)
    window = clean.filter(F.col("ts").between(F.lit(start), F.lit(end)))
    found = container_discovery(targets, clean, now)
    live = found.filter(F.col("container") != "").select(F.struct("namespace", "container").alias("_live")).distinct()
    own = F.struct(label_or_empty("labels", "namespace").alias("namespace"), label_or_empty("labels", "container").alias("container"))
    sums = workload_sums(window.join(live, own == F.col("_live"), "left_semi"), start, end).filter(F.col("resource").isin("cpu", "memory"))
    keyed = sums.join(
        found.filter(F.col("container") != "").withColumnRenamed("container", "workload"),
        ["namespace", "workload"],
    ).select(F.col("label").alias("target"), "resource", "ts", "value")
    grid = gap_fill(bucket_mean(keyed, ["target", "resource"]), keys=["target", "resource"])
    stats = segmented_quantiles(segment_tag(grid), keys=("target", "resource"))
    sized = pod_sizing(stats, keys=("target", "resource")).join(
        found.select(F.col("label").alias("target"), "report_group", "container"), "target"
    )
    sized = sized.select(
        "target",
        "report_group",
        "container",
        "resource",
        "p99",
        "recommended_request",
        "recommended_limit",
        "recommended_request_normal",
        "recommended_limit_normal",
        F.lit(None).cast("double").alias("recommended_cores"),
        F.lit(None).cast("string").alias("recommended_instance"),
        "used_segment",
        "match_samples",
        F.lit(None).cast("string").alias("skipped"),
    )
    missing = found.join(sized.select(F.col("target").alias("label")).distinct(), "label", "left_anti")
    skipped = missing.select(
        F.col("label").alias("target"),
        "report_group",
        "container",
        F.when(F.col("container") == "", F.lit("no live container among the candidates"))
        .otherwise(F.lit("no CPU or memory samples in the window"))
        .alias("skipped"),
    )
    for c in REPORT_COLUMNS:
        if c not in skipped.columns:
            skipped = skipped.withColumn(c, F.lit(None).cast(sized.schema[c].dataType))

    node_rows = pool_cpu(clean, inventory, start, end, as_of or now, pool)
    node_buckets = bucket_mean(node_rows.select("pool", "ts", F.col("cores").alias("value")), ["pool"])
    node_stats = segmented_quantiles(segment_tag(gap_fill(node_buckets, keys=["pool"])), ("pool",), NODE_QUANTILES)
    node = node_sizing(node_stats)
    pools = clean.sparkSession.createDataFrame([(pool,)], "pool string")
    node = pools.join(node, "pool", "left").select(
        F.lit(NODE_TARGET).alias("target"),
        F.lit(NODE_TARGET).alias("report_group"),
        F.lit(None).cast("string").alias("container"),
        F.when(F.col("recommended_cores").isNotNull(), F.lit("cpu")).alias("resource"),
        F.lit(None).cast("double").alias("p99"),
        *[F.lit(None).cast("string").alias(c) for c in REPORT_COLUMNS[5:9]],
        "recommended_cores",
        "recommended_instance",
        "used_segment",
        "match_samples",
        F.when(F.col("recommended_cores").isNull(), F.lit("no node CPU samples in the window")).alias("skipped"),
    )
    return sized.unionByName(skipped.select(*REPORT_COLUMNS)).unionByName(node)


def write_sizing_report(report: DataFrame, path: str) -> None:
    """One JSON record per target, holding its resource rows."""
    per_target = report.groupBy("target", "report_group", "container").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in REPORT_COLUMNS if c not in ("target", "report_group", "container")]))).alias(
            "resources"
        )
    )
    per_target.write.mode("overwrite").json(path)


def sizing_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sizing job over the 7 local days before the latest container CPU sample."""
    _, now = sample_span(spark, tables_dir, ["container_cpu_usage_seconds_total"])
    targets = read_table(spark, tables_dir, "workload_targets")
    inventory = read_table(spark, tables_dir, "node_inventory")
    report = sizing_report(
        targets, load_clean(spark, tables_dir), inventory, now, as_of=inventory_as_of(spark, tables_dir)
    )
    checkpoint_dir(spark)
    report = report.checkpoint()
    write_sizing_report(report, scratch_path(spark, "sizing-report"))
    return report


# Sections in display order: (report group, heading).
REPORT_SECTIONS = (("worker", "Workloads"), ("system", "Cluster services"), (NODE_TARGET, "Node pool"))
CLOSING = "Figures are suggestions from past load; no setting has been changed."


def _amount(resource, value):
    """A p99 with a readable unit: millicores for CPU, mebibytes for memory."""
    cpu = F.concat(F.round(value * 1000).cast("long").cast("string"), F.lit("m"))
    memory = F.concat(F.round(value / 2**20).cast("long").cast("string"), F.lit("Mi"))
    return F.coalesce(F.when(resource == "cpu", cpu).otherwise(memory), F.lit("-"))


def _range(low: str, high: str):
    return F.concat(F.coalesce(F.col(low), F.lit("-")), F.lit(".."), F.coalesce(F.col(high), F.lit("-")))


def sizing_report_text(report: DataFrame, lookback_days: int = 7) -> DataFrame:
    """The sizing report as text, one row per section: a line for each target and resource.

    A line gives request..limit for peak and off-peak hours and the p99 behind them, or why the target was skipped.
    The node pool's line gives its p95, from which its size follows with 30% to spare. Missing values print as ``-``.
    """
    pod = F.concat(
        F.col("target"), F.lit(" "), F.col("resource"), F.lit(": peak "),
        _range("recommended_request", "recommended_limit"), F.lit(", off-peak "),
        _range("recommended_request_normal", "recommended_limit_normal"),
        F.lit(" (p99 "), _amount(F.col("resource"), F.col("p99")), F.lit(")"),
    )
    node = F.format_string(
        "%s, %.2f cores (p95 %.2f)", F.col("recommended_instance"), F.col("recommended_cores"), F.col("recommended_cores") / 1.3
    )
    line = (
        F.when(F.col("skipped").isNotNull(), F.concat(F.col("target"), F.lit(": skipped, "), F.col("skipped")))
        .when(F.col("target") == NODE_TARGET, node)
        .otherwise(pod)
    )
    lines = F.sort_array(F.collect_list(F.struct("target", "resource", line.alias("line"))))
    sections = report.groupBy("report_group").agg(F.array_join(F.transform(lines, lambda row: row["line"]), "\n").alias("body"))
    known = report.sparkSession.createDataFrame(
        [(k, group, title) for k, (group, title) in enumerate(REPORT_SECTIONS)], "position int, report_group string, title string"
    )
    text = F.concat(F.coalesce("title", "report_group"), F.lit(f", last {lookback_days} days\n"), F.col("body"))
    sections = sections.join(known, "report_group", "left").select(
        F.coalesce("position", F.lit(len(REPORT_SECTIONS))).alias("position"), "report_group", text.alias("text")
    )
    closing = report.sparkSession.createDataFrame([(99, "footer", CLOSING)], sections.schema)
    return sections.unionByName(closing)


def write_sizing_text(sections: DataFrame, path: str) -> None:
    """The whole message as one text file, sections in order (a handful of rows)."""
    sections.orderBy("position").coalesce(1).select("text").write.mode("overwrite").text(path)


def sizing_report_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sizing job rendered as a chat message, one row per section."""
    return sizing_report_text(sizing_report_job(spark, tables_dir))
