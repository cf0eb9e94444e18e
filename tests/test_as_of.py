"""Facts joined to the version valid at their time."""

import datetime as dt

from strata.operators.temporal import SHARES_PER_KEY, join_as_of

VERSIONS = "uid string, name string, version_dtm timestamp_ntz, end_version_dtmx timestamp_ntz"


def day(number: int, year: int = 2020) -> dt.datetime:
    return dt.datetime(year, 1, number)


def joined(spark, facts, versions):
    return join_as_of(spark.createDataFrame(facts, "id long, uid string, at timestamp_ntz"),
                      spark.createDataFrame(versions, VERSIONS), "uid", "uid", "at").select("id", "v_name")


def test_each_fact_meets_the_version_valid_at_its_time(spark):
    versions = [("a", "first", day(2), day(5)), ("a", "second", day(5), None), ("b", "twice", day(1), None), ("b", "twice", day(1), None),
                ("c", "never loaded", None, None), (None, "no key", day(1), None)]
    facts = [(1, "a", day(1)), (2, "a", day(2)), (3, "a", day(5)), (4, "a", day(1, 2031)), (5, "a", None), (6, "b", day(3)),
             (7, "c", day(3)), (8, None, day(3)), (9, "d", day(3)), (10, "a", day(4)), (10, "a", day(4))]
    assert sorted(map(tuple, joined(spark, facts, versions).collect()), key=str) == sorted([
        (1, None), (2, "first"), (3, "second"), (4, "second"), (5, None), (6, "twice"), (6, "twice"),
        (7, None), (8, None), (9, None), (10, "first"), (10, "first")], key=str)
    assert joined(spark, [], versions).count() == 0


def test_a_long_valid_version_is_listed_once_per_share(spark):
    found = joined(spark, [(1, "a", day(1))], [("a", "old", day(1, 1900), None)])
    found.collect()
    plan, listed = [found._jdf.queryExecution().executedPlan()], []
    while plan:
        node = plan.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            plan.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            plan.append(node.plan())
        elif node.nodeName() == "Generate":
            listed.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        plan += [children.apply(i) for i in range(children.size())]
    assert listed == [SHARES_PER_KEY]
