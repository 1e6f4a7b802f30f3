"""Connected components: labels and the number of jobs that they take."""

from tidemark.llm.components import connected_components


def test_paths_stars_and_pairs_get_their_least_node_in_few_jobs(spark):
    order = [7, 2, 9, 4, 0, 8, 3, 6, 1, 5]
    edges = [*zip(order, order[1:]), *((20, k) for k in range(21, 30)), (31, 30), (30, 31)]
    context, group = spark.sparkContext, "components"
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    context.setJobGroup(group, group)
    try:
        found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup(group))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r["node"]: r["label"] for r in found} == dict.fromkeys(range(10), 0) | dict.fromkeys(range(20, 30), 20) | {30: 30, 31: 30}
    assert jobs < 40
