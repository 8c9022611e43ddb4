"""Connected components of edges that many partitions hold."""

import random

from txnscore.llm.components import connected_components


def test_plans_stay_small_over_many_rounds(spark):
    order = random.Random(3).sample(range(900), 900)  # a path whose links are spread over all partitions
    edges = spark.createDataFrame([*zip(order[:-1], order[1:]), (9001, 9002)], "a long, b long").repartition(6)
    found = connected_components(edges)
    members = {}
    for node, component in found.collect():
        members.setdefault(component, set()).add(node)
    assert sorted(map(len, members.values())) == [2, 900]
    estimated_bytes = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimated_bytes < 10**9
