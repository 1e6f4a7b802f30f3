"""Cost, scaling and match reports against restatements that go minute by minute or bucket by bucket."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from tests.helpers import at, naive_utc, raw_samples
from tidemark.operators import capacity_reports, running_costs
from tidemark.operators.features import event_calendar
from tidemark.sources.samples import clean_samples

MINUTE = 60
TYPES = "karpenter.sh/capacity-type", "node.kubernetes.io/instance-type", "topology.kubernetes.io/zone"


@pytest.fixture(scope="module")
def market(spark):
    """Prices that change up to a hundred times a day, repeated, blank and foreign ones among them."""
    draw = random.Random(1)
    prices = [("m5", z, "Linux/UNIX", draw.randrange(3000, 9000), str(draw.randint(0, 9) / 8)) for z in "ab" for _ in range(60)]
    prices += prices[:9] + [("m5", "a", "Linux/UNIX", 4000, "N/A"), ("m5", "a", "Windows", 0, "99"), ("r5", "a", "Linux/UNIX", 0, " 0.5 ")]
    rows = [(kind, zone, product, at(minute * MINUTE), price) for kind, zone, product, minute, price in prices]
    history = spark.createDataFrame(rows, "instance_type string, zone string, product string, ts timestamp, price string")
    return prices, history


def price_at(prices, kind, zone, minute):
    known = [(m, float(p)) for k, z, product, m, p in prices if (k, z, product) == (kind, zone, "Linux/UNIX") and p != "N/A" and m <= minute]
    return max(known)[1] if known else None


NODES = {"n1": ("spot", "m5", "a"), "n2": ("spot", "m5", "b"), "n3": ("on-demand", "m5", "a"), "n4": ("spot", "x1", "a"), "n5": None, "n6": ("SPOT", "r5", "a")}
USAGE = [("n1", 100, 3200), ("n1", 3000, 5000), ("n1", 6000, None), ("n2", 4000, 8800), ("n3", 10, 2000), ("n4", 0, 500), ("n5", 0, 60), ("n6", 0, 90), ("n6", 50, 20)]
END = 9500


def nodes_and_usage(spark):
    labels = [(name, dict(zip(TYPES, kind)) if kind else {}, None, at(0)) for name, kind in NODES.items() if name != "n5"]
    inventory = spark.createDataFrame(labels, "node_name string, labels map<string,string>, internal_ip string, seen_at timestamp")
    rows = [(name, at(s * MINUTE), None if e is None else at(e * MINUTE)) for name, s, e in USAGE]
    usage = spark.createDataFrame(rows + rows[:2], "node_name string, started_at timestamp, ended_at timestamp")
    catalog = spark.createDataFrame([("m5", 2.0, 1), ("r5", 3.0, 2)], "instance_type string, price_usd double, product_id long")
    return inventory, usage, catalog


def used_minutes():
    minutes = defaultdict(set)
    for name, start, end in USAGE:
        minutes[name] |= set(range(start, END if end is None else end))
    return minutes


def test_savings_follow_the_price_of_every_minute(spark, market):
    prices, history = market
    inventory, usage, catalog = nodes_and_usage(spark)
    found = running_costs.spot_savings(usage, inventory, history, catalog, at(0), at(END * MINUTE)).collect()
    assert len(found) == len(NODES)
    for row in found:
        _, kind, zone = NODES[row["node_name"]] or (None, None, None)
        ondemand = {"m5": 2.0, "r5": 3.0}.get(kind)
        paid = [price_at(prices, kind, zone, m) for m in used_minutes()[row["node_name"]]]
        known = [p for p in paid if p is not None and ondemand is not None]
        assert row["used_hours"] == pytest.approx(len(paid) / 60)
        assert row["priced_hours"] == pytest.approx(len(known) / 60)
        assert row["unpriced_hours"] == pytest.approx((len(paid) - len(known)) / 60)
        assert row["savings_usd"] == pytest.approx(sum(ondemand - p for p in known) / 60 if known else 0.0)


def test_all_node_costs_are_shared_out_by_use(spark, market):
    prices, history = market
    inventory, usage, catalog = nodes_and_usage(spark)
    day = 24 * 3600

    def counter(node, container, *points):
        return [("container_cpu_usage_seconds_total", {"node": node, "namespace": "shop", "container": container}, s, v, s) for s, v in points]

    clean = clean_samples(raw_samples(spark, [
        *counter("n1", "web", (7000, "10"), (7100, "40"), (7200, "5"), (7300, "NaN"), (3 * day, "11")),
        *counter("n1", "job", (7000, "0"), (7100, "15")),
        *counter("n1", "POD", (7000, "0"), (7100, "99")),
        *counter("n3", "web", (100, "1")),
        *counter("gone", "web", (100, "1"), (200, "3")),
    ]))
    end = at(END * MINUTE)
    nodes = running_costs.node_day_costs(usage, inventory, history, catalog, at(0), end, "Asia/Seoul")
    rows = running_costs.workload_costs(nodes, running_costs.cpu_seconds(clean, at(0), end, "Asia/Seoul")).collect()
    expected = defaultdict(float)
    for name, minutes in used_minutes().items():
        capacity, kind, zone = NODES[name] or (None, None, None)
        for minute in minutes:
            spot = price_at(prices, kind, zone, minute) if capacity == "spot" else None
            date = (naive_utc(at(minute * MINUTE)) + dt.timedelta(hours=9)).date()
            expected[name, date] += ({"m5": 2.0, "r5": 3.0}.get(kind, 0.0) if spot is None else spot) / 60
    assert sum(r["cost_usd"] for r in rows) == pytest.approx(sum(expected.values()))
    first = (naive_utc(at(0)) + dt.timedelta(hours=9)).date()
    found = {(r["date"], r["workload"]): (r["cpu_seconds"], r["cost_usd"]) for r in rows}
    assert found[first, "web"] == (pytest.approx(37.0), pytest.approx(expected["n1", first] * 35 / 50))
    assert found[first, "job"] == (pytest.approx(15.0), pytest.approx(expected["n1", first] * 15 / 50))
    later = first + dt.timedelta(days=3)
    assert found[later, "web"] == (pytest.approx(6.0), pytest.approx(expected["n1", later]))
    assert found[first, None][1] == pytest.approx(sum(v for (n, d), v in expected.items() if d == first and n != "n1"))


def test_market_prices_are_weighted_by_time(spark, market):
    prices, history = market
    products = spark.createDataFrame([(1, {"vcpu": "4"}), (2, {"vcpu": "many"})], "product_id long, attributes map<string,string>")
    catalog = spark.createDataFrame([("m5", 2.0, 1), ("r5", 0.0, 2)], "instance_type string, price_usd double, product_id long")
    found = running_costs.spot_market_report(history, catalog, products, at(2000 * MINUTE), at(END * MINUTE)).collect()
    assert len(found) == 3
    for row in found:
        held = [p for m in range(2000, END) if (p := price_at(prices, row["instance_type"], row["zone"], m)) is not None]
        mean = sum(held) / len(held)
        assert row["priced_hours"] == pytest.approx(len(held) / 60)
        assert (row["mean_price_usd"], row["max_price_usd"]) == (pytest.approx(mean), max(held))
        m5 = row["instance_type"] == "m5"
        assert row["vcpu"] == (4 if m5 else None)
        assert row["price_per_vcpu"] == (pytest.approx(mean / 4) if m5 else None)
        assert row["discount"] == (pytest.approx(1 - mean / 2) if m5 else None)


def traffic(spark, rows):
    return spark.createDataFrame([(*row[:2], at(row[2] * 300), row[3]) for row in rows], "namespace string, service string, bucket timestamp, value double")


@pytest.mark.parametrize("steps", [1, 3])
def test_forecasts_add_pods_in_time(spark, steps):
    draw = random.Random(steps)
    values = {(s, b): draw.choice([50.0, 200.0, 700.0, 2000.0]) for s in "ab" for b in range(80)}
    log = [("ns", "a", o, k, draw.choice([float("nan"), None, -5.0, 300.0, 2500.0]), created) for o in range(0, 70, 7) for k in range(1, 13) for created in (0, 1)]
    frame = spark.createDataFrame(
        [(n, s, at(o * 300), k, at((o + k) * 300), y, at(o * 300 + c)) for n, s, o, k, y, c in log],
        "namespace string, service string, origin_ts timestamp, step int, target_ts timestamp, yhat double, created_at timestamp",
    )
    found = capacity_reports.scaling_comparison(
        traffic(spark, [("ns", s, b, v) for (s, b), v in values.items()]), frame, dt.timedelta(minutes=5 * steps)
    )
    peaks = defaultdict(float)
    for _, s, origin, _, y, created in log:
        if created == 1:
            peaks[s, origin] = max(peaks[s, origin], 0.0 if y is None or math.isnan(y) else y)
    for row in found.collect():
        s, short, hours = row["service"], [0, 0], [0.0, 0.0]
        for b in range(steps, 80):
            plain = max(1, math.ceil(values[s, b - steps] * 1.2 / 150.0))
            origins = [o for of, o in peaks if of == s and b - 12 <= o <= b - steps]
            both = max(plain, math.ceil(peaks[s, max(origins)] * 1.2 / 150.0)) if origins else plain
            for k, pods in enumerate((plain, both)):
                short[k] += values[s, b] > 150 * pods
                hours[k] += pods / 12
        assert row["n_buckets"] == 80 - steps
        assert [row["short_buckets_without"], row["short_buckets_with"]] == short
        assert [row["pod_hours_without"], row["pod_hours_with"]] == [pytest.approx(h) for h in hours]
    assert found.count() == 2


def test_matches_are_held_against_quiet_days(spark):
    draw = random.Random(2)
    schedule = spark.createDataFrame(
        [(1, "2026-07-02", "10:00"), (1, "2026-07-02", "10:00"), (2, "2026-07-02", "11:07"), (3, "2026-08-01", "10:00"), (4, "2026-07-03", None)],
        "match_id long, date string, kickoff_utc string",
    )
    values = {b: float(draw.randint(0, 900)) for b in range(3 * 288)}
    found = capacity_reports.match_traffic(traffic(spark, [("ns", "web", b, v) for b, v in values.items()]), event_calendar(schedule)).collect()
    kickoffs = {1: 1440 + 600, 2: 1440 + 667}
    windows = {k: [b for b in values if m - 15 <= b * 5 <= m + 135] for k, m in kickoffs.items()}
    quiet = [b for b in values if not any(b in w for w in windows.values())]
    assert sorted(r["match_id"] for r in found) == [1, 2]
    for row in found:
        inside, kickoff = windows[row["match_id"]], kickoffs[row["match_id"]]
        peak = max(values[b] for b in inside)
        base = [statistics.median(values[q] for q in quiet if q % 288 == b % 288) for b in inside]
        assert row["peak_rps"] == peak and row["peak_pods"] == max(1, math.ceil(peak * 1.2 / 150.0))
        assert row["peak_minute"] == min(b for b in inside if values[b] == peak) * 5 - kickoff
        assert row["lift"] == pytest.approx(sum(values[b] for b in inside) / sum(base))
