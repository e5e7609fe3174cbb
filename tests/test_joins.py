from pyspark.sql import functions as F

from carelens.operators.joins import bounded_broadcast, spread_null_key


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=100), "k")
        unhinted = big.join(bounded_broadcast(big.select("k"), max_rows=100), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in unhinted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_null_keys_never_match(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "id long, pid string")
    right = spark.createDataFrame([("a",), ("2",), ("3",)], "pid string")
    keyed = left.withColumn("_k", spread_null_key(F.col("pid"), F.col("id")))
    matched = keyed.join(right.withColumnRenamed("pid", "_k"), "_k").select("id").collect()
    # Only the real key matches, although the other rows' ids appear as keys on the right.
    assert [r["id"] for r in matched] == [1]
    assert keyed.select("_k").distinct().count() == 3
