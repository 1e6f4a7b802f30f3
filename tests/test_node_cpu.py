"""Node CPU and published prices on small made-up counters, inventories and prices."""

import datetime as dt

import pytest

from tests.helpers import at, naive_utc, raw_samples
from tidemark.operators.nodes import label_join, label_join_conflicts, pool_cpu
from tidemark.sources.samples import clean_samples

INVENTORY = "node_name string, labels map<string,string>, internal_ip string, seen_at timestamp"


def _counters(spark, cores):
    """CPU counters, a sample a minute for ten minutes, of instances that are busy with the given numbers of cores."""
    rows = []
    for instance, busy in cores.items():
        for mode, rate in (("user", busy), ("idle", 1.0)):
            labels = {"instance": instance, "mode": mode, "cpu": "0"}
            rows += [("node_cpu_seconds_total", labels, s, str(rate * s), s) for s in range(0, 601, 60)]
    return clean_samples(raw_samples(spark, rows))


def _inventory(spark, nodes):
    rows = [
        (name, {"karpenter.sh/nodepool": pool, "role": "worker", "kubernetes.io/hostname": host}, ip, at(0))
        for name, pool, host, ip in nodes
    ]
    return spark.createDataFrame(rows, INVENTORY)


def _by_step(rows, *names):
    return {naive_utc(row["ts"]): tuple(row[name] for name in names) for row in rows}


def test_pool_cpu_sums_the_pool_s_nodes_only(spark):
    clean = _counters(spark, {"10.0.0.1:9100": 0.5, "10.0.0.2:9100": 0.25, "10.0.0.3:9100": 2.0})
    inventory = _inventory(
        spark, [("a", "spot-worker", "a", "10.0.0.1"), ("b", "spot-worker", "b", " 10.0.0.2 "), ("c", "system", "c", "10.0.0.3")]
    )
    found = _by_step(pool_cpu(clean, inventory, at(300), at(600), at(600)).collect(), "cores", "used_fallback")
    assert list(found) and all(cores == pytest.approx(0.75) and not fallback for cores, fallback in found.values())
    assert naive_utc(at(600)) in found


def test_pool_without_addresses_falls_back_to_all_nodes(spark):
    clean = _counters(spark, {"10.0.0.1:9100": 0.5, "10.0.0.3:9100": 2.0})
    inventory = _inventory(spark, [("c", "system", "c", "10.0.0.3")])
    found = _by_step(pool_cpu(clean, inventory, at(300), at(600), at(600)).collect(), "cores", "used_fallback")
    assert found[naive_utc(at(600))] == (pytest.approx(2.5), True)


def test_label_join_skips_and_reports_instances_of_several_nodes(spark):
    clean = _counters(spark, {"10.0.19.1:9100": 0.5, "shared:9100": 1.0, "10.0.19.10:9100": 1.0, ":9100": 1.0})
    inventory = _inventory(spark, [("a", "p", "ip-10-0-19-1", "1"), ("b", "p", "shared", "2"), ("c", "p", "shared", "3"), ("d", "p", "", "4")])
    joined = label_join(clean, inventory, at(600), at(600), at(600)).collect()
    assert [(row["instance"], row["cores"]) for row in joined] == [("10.0.19.1:9100", pytest.approx(0.5))]
    conflicts = label_join_conflicts(inventory, at(600)).collect()
    assert [(row["instance"], row["n_nodes"]) for row in conflicts] == [("shared:9100", 2)]
