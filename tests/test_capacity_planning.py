"""Match plans, load scenarios, bot cleaning, sizing replays and spot risk against plain restatements of each."""

import datetime as dt
import math
import random
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import T0, at, naive_utc, raw_samples
from tidemark.operators import capacity_reports, exposure, requests, sizing_backtest
from tidemark.operators.features import event_calendar
from tidemark.operators.isolation import isolation_scores
from tidemark.sources.samples import clean_samples

LOG = "request_id long, ts timestamp, namespace string, service string, method string, path string, status int, client_ip string, user_agent string"


def schedule(spark, *kickoffs):
    rows = [(n, f"2026-07-{1 + minute // 1440:02}", f"{minute % 1440 // 60}:{minute % 60:02}") for n, minute in enumerate(kickoffs)]
    return event_calendar(spark.createDataFrame(rows + rows[:1], "match_id long, date string, kickoff_utc string"))


def test_plan_repeats_the_median_lift_of_past_matches(spark):
    draw = random.Random(3)
    past, coming, now = [1440 + 602, 2 * 1440 + 600, 3 * 1440 + 660], [4 * 1440 + 602, 4 * 1440 + 700], 4 * 1440
    values = {b: float(draw.randint(0, 900)) for b in range(4 * 288 + 1)}
    frame = spark.createDataFrame([("ns", "web", at(b * 300), v) for b, v in values.items()], "namespace string, service string, bucket timestamp, value double")
    found = capacity_reports.match_plan(frame, schedule(spark, *past, *coming, past[0]), at(now * 60)).collect()

    def window(kickoff):
        return {b * 5 - kickoff // 5 * 5: b for b in range(6 * 288) if kickoff - 15 <= b * 5 <= kickoff + 135}

    busy = {b for kickoff in past + coming for b in window(kickoff).values()}
    usual = {t: statistics.median([v for b, v in values.items() if b % 288 == t and b not in busy]) for t in range(288)}
    expected = {}
    for kickoff in coming:
        for offset, b in window(kickoff).items():
            lifts = [values[p[offset]] / usual[p[offset] % 288] for p in map(window, past) if offset in p and usual[p[offset] % 288]]
            if lifts:
                expected[kickoff, b] = (offset, statistics.median(lifts), len(lifts), usual[b % 288] * statistics.median(lifts))
    assert len(found) == len(expected) > 50
    for row in found:
        kickoff, bucket = ((naive_utc(row[c]) - naive_utc(T0)).total_seconds() / 60 for c in ("kickoff", "bucket"))
        offset, lift, matches, rps = expected[int(kickoff), int(bucket) // 5]
        assert (row["offset_minutes"], row["past_matches"]) == (offset, matches)
        assert (row["lift"], row["expected_rps"]) == (pytest.approx(lift), pytest.approx(rps))
        assert row["pods"] == max(1, math.ceil(row["expected_rps"] * 1.2 / 150))
        assert row["nodes"] == max(1, math.ceil(row["expected_rps"] * 1.2 / 200 / 8))


def test_scenario_counts_every_request_around_whole_matches(spark):
    draw = random.Random(4)
    paths = ["/item/12?q=1", "/item/7", "/Item/7", "/a1b22/٣?x", "?", "", None]
    log = [(n, draw.randrange(0, 600 * 60_000) / 1000, "ns", draw.choice("ab"), draw.choice(["GET", None]), draw.choice(paths)) for n in range(3000)]
    log += [(9001, 0.0, "ns", "a", "GET", "/"), (9002, 36000.0, "ns", "a", "GET", "/")]
    rows = [(n, at(s), *rest, None, None, None) for n, s, *rest in log]
    kickoffs = [14, 15, 100, 160, 465, 466]
    found = requests.load_scenario(spark.createDataFrame(rows + rows[:99], LOG), schedule(spark, *kickoffs, 100)).collect()
    whole = [15, 100, 160, 465]
    each = Counter()
    for _, second, namespace, service, method, path in log:
        name = None if path is None else re.sub("[0-9]+", "{n}", path.split("?")[0])
        for kickoff in whole:
            minute = math.floor(second / 60) - kickoff
            if -15 <= minute < 135:
                each[(minute, namespace, service, method, name), kickoff] += 1
    expected = defaultdict(list)
    for (key, _), n in each.items():
        expected[key].append(n)
    assert {tuple(r[:5]): r["n_requests"] for r in found} == {key: sum(n) for key, n in expected.items()}
    shares = Counter()
    for row in found:
        counts = expected[tuple(row[:5])]
        assert row["rps"] == pytest.approx(sum(counts) / 240) and row["peak_rps"] == pytest.approx(max(counts) / 60)
        shares[row["minute"]] += row["share"]
    assert all(share == pytest.approx(1) for share in shares.values())


def test_clients_are_described_by_day_and_bots_leave_the_traffic(spark):
    draw = random.Random(5)
    log = []  # made-up visitors: one asks for the same page every ten seconds, the others browse
    for client in range(60):
        second = draw.randrange(80_000)
        for _ in range(draw.randint(1, 30)):
            second += draw.expovariate(1 / 60)
            log.append((second, f"/{draw.randint(0, 50)}", None if client == 7 else f"10.0.0.{client}", "browser"))
    log += [(1000 + 10 * k, "/price", None, None) for k in range(3000)]
    rows = [(n, at(round(s, 3)), "ns", "web", "GET", path, 200, ip, agent) for n, (s, path, ip, agent) in enumerate(log)]
    frame = spark.createDataFrame(rows + rows[:50], LOG)
    clients = requests.client_days(frame, threshold=0.6)
    days = defaultdict(list)
    for row in rows:
        local = naive_utc(row[1]) + dt.timedelta(hours=9)
        days[row[7], row[8], local.date()].append((local, row[5]))
    found = {tuple(r[:3]): r for r in clients.collect()}
    assert found.keys() == days.keys()
    for key, seen in days.items():
        row, times = found[key], sorted(t for t, _ in seen)
        pauses = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        even = [abs(p - statistics.median(pauses)) <= 0.1 * statistics.median(pauses) + 1e-9 for p in pauses]
        assert row["n_requests"] == len(seen)
        assert row["requests_per_hour"] == pytest.approx(len(seen) / len({t.replace(minute=0, second=0, microsecond=0) for t in times}))
        assert row["path_share"] == pytest.approx(len({p for _, p in seen}) / len(seen))
        assert row["even_share"] == pytest.approx(sum(even) / len(even) if len(seen) >= 10 else 0)
    bots = {key for key, row in found.items() if row["is_bot"]}
    assert any(key[:2] == (None, None) for key in bots)
    kept = requests.human_traffic(frame, clients).agg({"n_requests": "sum"}).first()[0]
    assert kept == sum(len(seen) for key, seen in days.items() if key not in bots)


def test_isolation_score_is_near_its_limit(spark):
    """Three values on a line: their expected depths follow from the lengths of the two gaps."""
    rows = spark.createDataFrame([(0.0, 5), (1.0, 5), (4.0, 5)], "x double, same int")
    found = {r["x"]: r["score"] for r in isolation_scores(rows, ["x", "same"], "score").collect()}
    depth = {0.0: 1 / 4 + 2 * 3 / 4, 1.0: 2.0, 4.0: 3 / 4 + 2 * 1 / 4}
    usual = 2 * 1.5 - 2 * 2 / 3
    assert all(found[x] == pytest.approx(2 ** (-d / usual), abs=0.03) for x, d in depth.items())
    assert isolation_scores(rows.limit(1), ["x"], "score").first()["score"] is None
    assert isolation_scores(rows.limit(0), ["x"], "score").count() == 0


def test_sizes_of_a_day_come_from_the_week_before(spark):
    draw = random.Random(6)
    midnight = 15 * 3600  # in Seoul, after T0
    usage = [
        ("shop", "web", series, midnight + day * 86400 + step * 300, draw.uniform(0.1, 2.0) * (1 + day % 3), "cpu")
        for series in "ab" for day in range(10) for step in range(0, 288, 4)
    ]
    frame = spark.createDataFrame([(*u[:3], at(u[3]), *u[4:]) for u in usage], "namespace string, container string, series_id string, ts timestamp, value double, resource string")
    found = {(r["date"] - dt.date(2026, 7, 2)).days: r for r in sizing_backtest.sizing_backtest(frame).collect()}
    assert sorted(found) == list(range(1, 10))
    for date, row in found.items():
        means = defaultdict(list)
        for u in usage:
            if date - 7 <= (u[3] - midnight) // 86400 < date:
                means[u[3]].append(u[4])
        at_steps = sorted((t, statistics.mean(v)) for t, v in means.items())
        steps = np.arange(at_steps[0][0], at_steps[-1][0] + 1, 300)
        filled = np.interp(steps, *zip(*at_steps))
        peak = (steps - midnight) % 86400 >= 12 * 3600
        p99 = {name: round(float(np.quantile(filled[part], 0.99)), 6) for name, part in (("peak", peak), ("normal", ~peak))}
        request = {name: math.floor(q * 1.2 * 1000) for name, q in p99.items()}
        limit = {name: math.floor(q * 2 * 1000) for name, q in p99.items()}
        assert (row["request"], row["limit"], row["request_normal"], row["limit_normal"]) == (request["peak"], limit["peak"], request["normal"], limit["normal"])
        own = [(u[4] * 1000, "peak" if (u[3] - midnight) % 86400 >= 12 * 3600 else "normal") for u in usage if (u[3] - midnight) // 86400 == date]
        assert row["n_values"] == len(own)
        assert row["over_request"] == sum(v > request[s] for v, s in own)
        assert row["over_limit"] == sum(v > limit[s] for v, s in own) <= row["over_request"]
        assert row["unused_share"] == pytest.approx(1 - sum(v for v, _ in own) / sum(request[s] for _, s in own))


def test_usage_leaves_out_pause_containers(spark):
    samples = [("container_memory_working_set_bytes", {"namespace": "n", "container": c}, 100, "5", 100) for c in ("web", "POD", "")]
    found = sizing_backtest.container_usage(clean_samples(raw_samples(spark, samples)), at(0), at(600)).collect()
    assert [(r["container"], r["value"], r["resource"]) for r in found] == [("web", 5.0, "memory")]


def test_exposure_names_the_pool_whose_loss_hurts_most(spark):
    draw = random.Random(7)
    kind, zone, capacity = "node.kubernetes.io/instance-type", "topology.kubernetes.io/zone", "karpenter.sh/capacity-type"
    snapshots = [
        (f"n{draw.randrange(8)}", {capacity: draw.choice(["spot", "spot", "spot", "SPOT", "on-demand"]), kind: draw.choice(["m5", "r5", ""]), zone: draw.choice("ab")}, None, draw.randrange(30 * 12) * 300)
        for _ in range(60)
    ]
    snapshots = list({(s[0], s[3]): s for s in snapshots}.values()) + [("n0", {}, None, 0)]
    inventory = spark.createDataFrame([(*s[:3], at(s[3])) for s in snapshots + snapshots[:5]], "node_name string, labels map<string,string>, internal_ip string, seen_at timestamp")
    metric = "container_memory_working_set_bytes"
    samples = [(metric, {"namespace": "ns", "container": draw.choice(["web", "job", "POD"]), "pod": draw.choice(["p1", "p2", "p3", "p4", ""]), "node": f"n{draw.randrange(9)}"}, draw.randrange(40 * 3600), "NaN", None) for _ in range(900)]
    found = exposure.spot_exposure(raw_samples(spark, samples + samples[:90]), inventory).collect()

    placed = {}
    for _, labels, second, _, _ in samples:
        if labels["pod"] and labels["container"] != "POD":
            key = second // 3600, labels["container"], labels["pod"]
            placed[key] = max(placed.get(key, (-1, "")), (second, labels["node"]))
    pools = defaultdict(list)
    for (hour, workload, _), (_, node) in placed.items():
        end = (hour + 1) * 3600
        known = [s for s in snapshots if s[0] == node and end - 12 * 3600 < s[3] <= end]
        labels = max(known, key=lambda s: s[3])[1] if known else {}
        spot = labels.get(capacity) == "spot" and labels[kind]
        pools[hour, workload].append((labels[kind], labels[zone]) if spot else None)
    assert len(found) == len(pools)
    for row in found:
        mine = pools[int((naive_utc(row["hour"]) - naive_utc(T0)).total_seconds()) // 3600, row["workload"]]
        spot = Counter(p for p in mine if p)
        worst = min(spot, key=lambda p: (-spot[p], p)) if spot else (None, None)
        assert (row["n_pods"], row["n_spot_pods"], row["pods_at_risk"]) == (len(mine), sum(spot.values()), max(spot.values(), default=0))
        assert (row["instance_type"], row["zone"]) == worst
        assert row["share_at_risk"] == pytest.approx(row["pods_at_risk"] / len(mine))
