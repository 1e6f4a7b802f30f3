"""Node, price and discovery jobs against their reference SQL."""

import os

import pytest

from tests.oracle import assert_same_rows
from tidemark.plans import infrastructure as infra
from tidemark.plans import infrastructure_sql as sql

CASES = [
    (infra.spot_nodes_job, sql.SPOT_NODES_SQL, ["node_name"]),
    (infra.pool_addresses_job, sql.POOL_ADDRESSES_SQL, ["node_name", "internal_ip"]),
    (infra.price_catalog_scan_job, sql.PRICE_CATALOG_SQL, ["instance_type"]),
    (infra.spot_price_join_job, sql.SPOT_PRICE_JOIN_SQL, ["node_name"]),
    (infra.ondemand_price_join_job, sql.ONDEMAND_PRICE_JOIN_SQL, ["node_name"]),
    (infra.spot_price_export_job, sql.SPOT_PRICE_EXPORT_SQL, ["node_name"]),
    (infra.container_discovery_job, sql.CONTAINER_DISCOVERY_SQL, ["label"]),
    (infra.price_gauges_job, sql.PRICE_GAUGES_SQL, ["metric", "node_name"]),
    (infra.spot_savings_job, sql.SPOT_SAVINGS_SQL, ["node_name"]),
]

# Jobs over node counters: at the smallest scales few 5-minute ranges hold two samples, so rows may be empty.
SPARSE_CASES = [
    (infra.pool_cpu_job, sql.POOL_CPU_SQL, ["pool", "ts"]),
    (infra.node_sizing_job, sql.NODE_SIZING_SQL, ["pool"]),
    (infra.label_join_job, sql.LABEL_JOIN_SQL, ["instance", "ts"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, query, key):
    tables = os.path.join(data_root, scale)
    assert assert_same_rows(job(spark, tables), tables, query, key) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,query,key", SPARSE_CASES, ids=[c[0].__name__ for c in SPARSE_CASES])
def test_counter_jobs_match_reference_sql(spark, data_root, scale, job, query, key):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), tables, query, key, rel=1e-9, abs_=1e-9)
