from starmart.llm.components import components


def test_labels_reach_along_a_path_and_are_never_broadcast(spark):
    plans = spark._jsparkSession.sharedState().statusStore()
    before = plans.executionsCount()
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 30)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {k: 10 for k in range(10, 31)} | {40: 40, 50: 40}
    ran = plans.executionsList(before, 1000)
    text = [ran.apply(i).physicalPlanDescription() for i in range(ran.size())]
    assert any("SortMergeJoin" in x for x in text) and not any("BroadcastExchange" in x for x in text)
