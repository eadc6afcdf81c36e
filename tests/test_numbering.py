import random

from pyspark.sql import functions as F

from tagloom.operators.numbering import numbered


def test_numbers_are_gap_free_over_many_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a"] * 8 + ["b", None, ""]), rng.choice([None, *range(400)])) for _ in range(3_000)]
    df = spark.createDataFrame(rows, "team string, score int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = numbered(df, [F.desc("score")], ("team",)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for team in {"a", "b", None, ""}:
        scores = sorted((s for t, s in rows if t == team), key=lambda s: (s is None, -(s or 0)))
        got = sorted((r for r in found if r.team == team), key=lambda r: r.number)
        assert [r.number for r in got] == list(range(len(scores)))
        assert [r.score for r in got] == scores
        assert {r.group_size for r in got} == {len(scores)}


def test_one_order_for_all_rows_and_no_rows(spark):
    df = spark.range(1_000).withColumn("text", F.lpad("id", 5, "0"))
    found = numbered(df.repartition(7), ["text"])
    assert found.where("number != id OR group_size != 1000").count() == 0
    assert found.count() == 1_000
    assert numbered(df.limit(0), ["text"]).count() == 0
