"""Continuous inference: on every micro-batch, merge samples, score the trailing window, publish gauges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.gauges import signal_pushes
from tidemark.operators.selection import as_utc
from tidemark.plans.training import JOB_MODEL, prediction_report
from tidemark.sinks.models import read_models
from tidemark.streaming.samples import append_samples, read_sample_log

HISTORY = dt.timedelta(hours=4)
PREDICTION_SCHEMA = (
    "namespace string, service string, inference_ts timestamp, "
    "horizon array<struct<step:int,minutes_ahead:int,predicted_rps:double>>, predicted_rps_peak_1h double, "
    "current_rps double, recommended_pods int, recommended_nodes int, skipped string, batch_id bigint"
)


def _write_for_batch(df: DataFrame, path: str) -> None:
    """Write rows under their batch id, replacing that batch's rows if it is replayed."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def score_batch(
    batch: DataFrame,
    batch_id: int,
    sample_log: str,
    models_path: str,
    out_dir: str,
    model: str = JOB_MODEL,
    events: DataFrame | None = None,
) -> None:
    """Append one micro-batch to the sample log, then run the inference job at the latest sample time of the log.

    A batch of late samples only therefore doesn't move the clock back.

    Predictions and the gauges they publish are stored under the batch id,
    so a replay after a failure rewrites the same rows.  ``model`` names the
    autoregressive head the stored models were fitted with, ``events`` the matches they were fitted with.
    """
    spark = batch.sparkSession
    (latest,) = batch.agg(F.max("ts")).first()
    if latest is None:
        return
    append_samples(batch, batch_id, sample_log)
    (newest,) = read_sample_log(spark, sample_log, latest).agg(F.max("ts")).first()
    now = as_utc(newest)
    recent = read_sample_log(spark, sample_log, now - HISTORY).filter(F.col("ts") <= F.lit(now))
    report = prediction_report(recent, read_models(spark, models_path), now, HISTORY, model, events=events)
    report = report.withColumn("batch_id", F.lit(batch_id).cast("long"))
    _write_for_batch(report, os.path.join(out_dir, "predictions"))

    scored = spark.read.schema(PREDICTION_SCHEMA).parquet(os.path.join(out_dir, "predictions")).filter(
        (F.col("batch_id") == batch_id) & F.col("skipped").isNull()
    )
    signals = scored.select(
        "namespace",
        "service",
        "predicted_rps_peak_1h",
        "recommended_pods",
        F.greatest(F.lit(1.0), F.col("predicted_rps_peak_1h") * 1.2 / 200.0).alias("required_cpu_cores"),
        "recommended_nodes",
        "current_rps",
    )
    pushes = signal_pushes(signals, now)
    _write_for_batch(pushes.withColumn("batch_id", F.lit(batch_id).cast("long")), os.path.join(out_dir, "pushes"))


def start_signal_stream(
    stream: DataFrame,
    sample_log: str,
    models_path: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    model: str = JOB_MODEL,
    events: DataFrame | None = None,
) -> StreamingQuery:
    """Score every trigger with the latest models; the checkpoint makes restarts resume, not repeat."""

    def each(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, batch_id, sample_log, models_path, out_dir, model, events)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(os.path.join(out_dir, "predictions"))
