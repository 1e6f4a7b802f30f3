"""Logged requests: load scenarios from past matches, and clients that browse like machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import bucket_start
from tidemark.operators.isolation import isolation_scores

#: Minutes around a kickoff that a scenario covers; the last one is left out.
BEFORE, AFTER = 15, 135
MINUTE_US = 60_000_000
ROUTE = ["namespace", "service", "method", "route"]
CLIENT_DAY = ["client_ip", "user_agent", "date"]
BOT_THRESHOLD = 0.7
#: Clients with fewer requests a day have no rhythm to speak of.
MIN_REQUESTS = 10


def route(path: Column) -> Column:
    """A path without its query string, every number in it replaced by ``{n}``."""
    return F.regexp_replace(F.substring_index(path, "?", 1), "[0-9]+", "{n}")


def load_scenario(log: DataFrame, events: DataFrame) -> DataFrame:
    """Request rates per minute around a kickoff and per route, over all past matches that the log covers whole.

    Kickoffs without a request of that kind count as 0 in ``rps``; ``peak_rps`` is the busiest kickoff's. Requests logged
    twice count once.
    """
    span = log.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    kickoffs = events.where("event = 'match_start'").select(F.col("ts").alias("kickoff")).distinct().join(span).where(
        (F.timestamp_add("MINUTE", F.lit(-BEFORE), F.col("kickoff")) >= F.col("first"))
        & (F.timestamp_add("MINUTE", F.lit(AFTER), F.col("kickoff")) <= F.col("last"))
    )
    minutes = F.explode(F.sequence(F.lit(-BEFORE), F.lit(AFTER - 1))).alias("minute")
    start = F.unix_micros("kickoff") + F.col("minute").cast("long") * MINUTE_US
    minutes = kickoffs.select("kickoff", minutes).withColumn("clock", F.floor(start / MINUTE_US))
    requests = log.withColumn("clock", F.floor(F.unix_micros("ts") / MINUTE_US)).join(minutes, "clock").distinct()
    each = requests.withColumn("route", route(F.col("path"))).groupBy("kickoff", "minute", *ROUTE).agg(F.count("*").alias("n"))
    found = each.groupBy("minute", *ROUTE).agg(F.sum("n").alias("n_requests"), F.max("n").alias("most"))
    totals = each.groupBy("minute").agg(F.sum("n").alias("total"))
    matches = kickoffs.agg(F.count("*").alias("matches"))
    return found.join(totals, "minute").join(matches).select(
        "minute", *ROUTE, "n_requests",
        (F.col("n_requests") / (60 * F.col("matches"))).alias("rps"),
        (F.col("most") / 60).alias("peak_rps"),
        (F.col("n_requests") / F.col("total")).alias("share"),
    )


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality of all keys, null being a value like any other."""
    same = F.lit(True)
    for key in keys:
        same = same & left[key].eqNullSafe(right[key])
    return same


def even_shares(requests: DataFrame) -> DataFrame:
    """``even_share`` of each client and day: how many pauses between requests are within a tenth of the median pause.

    Neighbouring requests are found hour by hour, and hours are then joined by their ends, so that no task sorts a busy
    client's whole day. A day holds few enough different pauses for one task, however many requests it has.
    """
    hours = Window.partitionBy(*CLIENT_DAY, "hour").orderBy("ts")
    within = requests.select(*CLIENT_DAY, (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(hours))).alias("pause"))
    ends = requests.groupBy(*CLIENT_DAY, "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy(*CLIENT_DAY).orderBy("first"))
    between = ends.select(*CLIENT_DAY, (F.unix_micros("first") - F.unix_micros(earlier)).alias("pause"))
    pauses = within.union(between).where("pause is not null").groupBy(*CLIENT_DAY, "pause").agg(F.count("*").alias("times"))
    usual = F.percentile("pause", F.lit(0.5), F.col("times")).over(Window.partitionBy(*CLIENT_DAY))
    even = F.abs(F.col("pause") - F.col("usual")) * 10 <= F.col("usual")
    return pauses.withColumn("usual", usual).groupBy(*CLIENT_DAY).agg(
        (F.sum(F.when(even, F.col("times")).otherwise(0)) / F.sum("times")).alias("even_share")
    )


def client_days(log: DataFrame, zone: str = "Asia/Seoul", threshold: float = BOT_THRESHOLD) -> DataFrame:
    """How each client browsed on each local date, and whether it stands out like a bot or macro.

    A client is an address and user agent as logged, missing ones included. Requests logged twice count once.
    """
    local = F.from_utc_timestamp("ts", zone)
    requests = log.distinct().withColumn("date", F.to_date(local)).withColumn("hour", F.date_trunc("hour", local))
    paths = requests.groupBy(*CLIENT_DAY, "path", "hour").agg(F.count("*").alias("n"))
    known = paths.groupBy(*CLIENT_DAY).agg(
        F.sum("n").alias("n_requests"), F.count_distinct("hour").alias("hours"), F.count_distinct("path").alias("paths")
    )
    pauses = even_shares(requests)
    rhythm = F.when(F.col("n_requests") >= MIN_REQUESTS, F.col("even_share")).otherwise(0.0)
    described = known.join(pauses, _same(known, pauses, CLIENT_DAY), "left").select(
        *(known[key] for key in CLIENT_DAY), "n_requests",
        (F.col("n_requests") / F.col("hours")).alias("requests_per_hour"),
        (F.col("paths") / F.col("n_requests")).alias("path_share"),
        F.coalesce(rhythm, F.lit(0.0)).alias("even_share"),
    ).checkpoint()
    scored = isolation_scores(described, ["requests_per_hour", "path_share", "even_share"], "bot_score")
    return scored.withColumn("is_bot", F.col("bot_score") > threshold)


def human_traffic(log: DataFrame, clients: DataFrame, zone: str = "Asia/Seoul", step_seconds: int = 300) -> DataFrame:
    """Requests per service and bucket, without those of clients on days when they are flagged in ``clients``.

    Requests are counted before flagged ones are taken out, so that busy clients are few rows by then.
    """
    date = F.to_date(F.from_utc_timestamp("ts", zone))
    requests = log.distinct().withColumn("date", date).withColumn("bucket", bucket_start("ts", step_seconds))
    counted = requests.groupBy(*CLIENT_DAY, "namespace", "service", "bucket").agg(F.count("*").alias("n"))
    bots = clients.where("is_bot").select(*CLIENT_DAY)
    kept = counted.join(bots, _same(counted, bots, CLIENT_DAY), "left_anti")
    return kept.groupBy("namespace", "service", "bucket").agg(F.sum("n").alias("n_requests"))
