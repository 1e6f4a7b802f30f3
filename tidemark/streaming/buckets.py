"""Five-minute means of a sample stream, each emitted once: when the watermark or the end of the input closes it.

The watermark follows the samples, not the micro-batches: a sample is late if its time is earlier than the greatest time
that had arrived by its own arrival, less a delay. So the same samples are kept however the stream is cut into batches.

Between batches the stream keeps a small table of open samples in its checkpoint: those of buckets that aren't closed,
and those that can't be judged yet, because more samples may arrive at the same moment, or because they carry no
arrival time and therefore count as the last to arrive.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import bucket_start
from tidemark.operators.resample import STEP_SECONDS, resample_mean
from tidemark.sources.samples import clean_samples
from tidemark.sources.tables import SCHEMAS

DELAY = dt.timedelta(minutes=10)
SAMPLE_COLUMNS = SCHEMAS["metric_samples"].fieldNames()
#: What a stored sample is to later batches. One row of stage `seen` carries the greatest sample time so far.
WAITING, OPEN, CLOSED, SEEN = "waiting", "open", "closed", "seen"
#: A minute of arrival. Those of samples without an arrival time come after all others.
MINUTE = ["unstamped", "minute"]

_STATE_SCHEMA = "metric string, labels map<string,string>, ts timestamp, value string, received_at timestamp, batch bigint, stage string"
_BUCKET_SCHEMA = "group_id string, bucket timestamp, value double, n_values bigint, batch bigint"


def _placed(samples: DataFrame) -> DataFrame:
    """The samples with their minute of arrival; those without `received_at` have minutes of their own, by `ts`."""
    minute = F.date_trunc("minute", F.coalesce("received_at", "ts"))
    return samples.select("*", F.col("received_at").isNull().alias("unstamped"), minute.alias("minute"))


def greatest_by_minute(samples: DataFrame) -> DataFrame:
    """The greatest `ts` of each minute of arrival."""
    return _placed(samples).groupBy(*MINUTE).agg(F.max("ts").alias("ts"))


def in_time(
    samples: DataFrame,
    seen: dt.datetime | None,
    delay: dt.timedelta = DELAY,
    waiting: Column | None = None,
    minutes: DataFrame | None = None,
) -> DataFrame:
    """The samples that aren't late: `ts` is at most `delay` before the greatest `ts` that had arrived when they did.

    Samples of the same moment have arrived too. Samples without `received_at` arrive after all others, in order of
    `ts`. `seen` is the greatest time before these samples. Samples for which `waiting` holds aren't judged: they are
    kept and make no other late. `minutes` is what `greatest_by_minute` finds for the judged samples, if known.

    The greatest times at the start and at the end of its minute of arrival decide almost every sample, so that it needn't
    be shuffled. There is one row for a minute, few enough to order as a whole and to broadcast. Only for samples
    between both bounds is the running maximum taken within their minute, and the others lend it no more than their times.
    """
    waiting = F.lit(False) if waiting is None else waiting
    minutes = greatest_by_minute(samples.where(~waiting)) if minutes is None else minutes

    def greatest_until(row: int):
        # greatest leaves nulls out
        until = Window.orderBy(*MINUTE).rowsBetween(Window.unboundedPreceding, row)
        return F.greatest(F.max("ts").over(until), F.lit(seen).cast("timestamp"))

    bounds = minutes.select(*MINUTE, greatest_until(-1).alias("before"), greatest_until(0).alias("after"))
    # a waiting sample may be alone in its minute
    placed = _placed(samples).join(F.broadcast(bounds), MINUTE, "left")

    def reaches(greatest: str):
        return F.col("ts") >= F.col(greatest) - F.lit(delay)

    unsure = ~reaches("after") & F.coalesce(reaches("before"), F.lit(True))
    raising = F.coalesce(F.col("ts") > F.col("before"), F.lit(True))
    times = placed.where(~waiting & (unsure | raising)).select(
        *MINUTE,
        F.coalesce("received_at", "ts").alias("arrival"),
        "ts",
        "before",
        F.when(unsure, F.struct(*samples.columns)).alias("sample"),
    )
    by_then = Window.partitionBy(*MINUTE).orderBy("arrival").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn("greatest", F.greatest(F.max("ts").over(by_then), "before"))
    found = times.where(F.col("sample").isNotNull() & reaches("greatest")).select("sample.*")
    return placed.where(waiting | reaches("after")).select(*samples.columns).unionByName(found)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _state_path(checkpoint: str, batch_id: int) -> str:
    # two places in turn: a batch that is run again finds its predecessor's state untouched
    return os.path.join(checkpoint, "open-samples", f"place={batch_id % 2}")


def advance(arrived: DataFrame, batch_id: int, table: str, checkpoint: str, delay: dt.timedelta = DELAY, last: bool = False) -> None:
    """Takes in one batch of raw samples and appends the buckets that it closes to `table`, under the batch's id.

    With `last` no more samples will come: every waiting sample is judged and every open bucket closes. Running a
    batch again gives the same state and the same rows.
    """
    spark = arrived.sparkSession
    arrived = arrived.select(*SAMPLE_COLUMNS)
    state = _read(spark, _state_path(checkpoint, batch_id - 1), _STATE_SCHEMA) if batch_id else None
    before = None
    if state is not None:
        (before,) = state.where(F.col("stage") == SEEN).agg(F.max("ts")).first()
        arrived = arrived.unionByName(state.where(F.col("stage") == WAITING).select(*SAMPLE_COLUMNS))
    waiting = F.lit(False)
    if not last:
        (newest,) = arrived.agg(F.max("received_at")).first()
        waiting = F.coalesce(F.col("received_at") >= F.lit(newest), F.lit(True))
    # one row for a minute of arrival, kept while the batch is judged so that its samples aren't read again for it
    minutes = greatest_by_minute(arrived.where(~waiting)).persist()
    try:
        (latest,) = minutes.agg(F.max("ts")).first()
        seen = max((time for time in (before, latest) if time is not None), default=None)
        end = bucket_start("ts", STEP_SECONDS) + F.lit(dt.timedelta(seconds=STEP_SECONDS))
        closed = F.lit(True) if last else F.coalesce(end <= F.lit(seen).cast("timestamp") - F.lit(delay), F.lit(False))
        judged = F.when(closed, CLOSED).otherwise(OPEN)

        samples = in_time(arrived, before, delay, waiting, minutes)
        samples = samples.withColumn("stage", F.when(waiting, WAITING).otherwise(judged))
        if state is not None:
            still_open = state.where(F.col("stage") == OPEN).select(*SAMPLE_COLUMNS)
            samples = samples.unionByName(still_open.withColumn("stage", judged))
        marker = spark.createDataFrame([(None, None, seen, None, None, SEEN)], samples.schema)
        path = _state_path(checkpoint, batch_id)
        stored = samples.unionByName(marker).withColumn("batch", F.lit(batch_id).cast("long"))
        stored.write.mode("overwrite").partitionBy("stage").parquet(path)
    finally:
        minutes.unpersist()

    done = spark.read.schema(_STATE_SCHEMA).parquet(path).where(F.col("stage") == CLOSED)
    buckets = resample_mean(clean_samples(done.select(*SAMPLE_COLUMNS)))
    buckets.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))


def start_bucket_stream(
    stream: DataFrame, table: str, checkpoint: str, delay: dt.timedelta = DELAY, available_now: bool = True
) -> StreamingQuery:
    """Appends closed buckets to a table. `stream` holds raw samples in order of arrival; a restart resumes."""

    def each(batch: DataFrame, batch_id: int) -> None:
        advance(batch, batch_id, table, checkpoint, delay)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finish_bucket_stream(spark: SparkSession, table: str, checkpoint: str, delay: dt.timedelta = DELAY) -> None:
    """Closes all buckets still open after the stream has stopped, if its input has ended for good."""
    state = _read(spark, os.path.join(checkpoint, "open-samples"), _STATE_SCHEMA)
    if state is None:
        return
    (latest,) = state.agg(F.max("batch")).first()
    advance(spark.createDataFrame([], SCHEMAS["metric_samples"]), latest + 1, table, checkpoint, delay, last=True)


def read_buckets(spark: SparkSession, table: str) -> DataFrame:
    """All buckets emitted so far."""
    return spark.read.schema(_BUCKET_SCHEMA).parquet(table).drop("batch")
