"""Jobs give the same rows when their lookup sides are joined by shuffles instead of broadcasts."""

import os

import pytest

from tests.oracle import assert_same_rows
from tidemark.plans import forecasting as fc
from tidemark.plans import forecasting_sql as fc_sql
from tidemark.plans import infrastructure as infra
from tidemark.plans import infrastructure_sql as infra_sql

CASES = [
    (infra.ondemand_price_join_job, infra_sql.ONDEMAND_PRICE_JOIN_SQL, ["node_name"]),
    (infra.spot_price_export_job, infra_sql.SPOT_PRICE_EXPORT_SQL, ["node_name"]),
    (infra.spot_savings_job, infra_sql.SPOT_SAVINGS_SQL, ["node_name"]),
    (fc.anomaly_clean_job, fc_sql.ANOMALY_CLEAN_SQL, ["group_id", "bucket"]),
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def shuffle_only(spark):
    before = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_without_broadcasts(shuffle_only, data_root, scale, job, query, key, capsys):
    tables = os.path.join(data_root, scale)
    result = job(shuffle_only, tables)
    capsys.readouterr()
    result.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert_same_rows(result, tables, query, key)
