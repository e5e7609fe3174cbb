"""Published tables, yearly extracts and checks of the lookup tables."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from carelens.operators import dimensions
from carelens.plans import cohort_jobs as J
from carelens.session import workspace
from carelens.sources.extracts import YearRules, merge_extracts, unreadable_cells
from carelens.sources.tables import Tables, publish, read_fiscal_year, read_published


def test_year_partitions_prune_and_reunite(spark, small_dir):
    folder = workspace(spark, "episodes-test")
    stored = J.load_episode_years(spark, small_dir, target=folder)
    years = [r["fiscal_year"] for r in stored.select("fiscal_year").distinct().collect()]
    one = read_fiscal_year(spark, folder, years[0])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and years[0] in plan
    assert one.count() == stored.where(F.col("fiscal_year") == years[0]).count()
    assert sum(read_fiscal_year(spark, folder, y).count() for y in years) == stored.count()


def test_failed_write_leaves_the_published_table(spark):
    path = workspace(spark, "published")
    first = publish(spark.range(5), path)
    with pytest.raises(Exception, match="broken row"):
        publish(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id")), path)
    assert read_published(spark, path).count() == 5
    publish(spark.range(7), path)
    assert read_published(spark, path).count() == 7 and first.count() == 5  # readers of the first version keep it


def test_extracts_are_read_by_the_rules_of_their_year(spark):
    schema = StructType([StructField("episode_id", LongType()), StructField("age", IntegerType()), StructField("born", DateType()), StructField("site", StringType())])
    rules = {"a": YearRules(missing=("site",), as_text=("born", "age")), "b": YearRules(renamed={"site": "place"})}
    a = spark.createDataFrame([(1, " 7 ", " 02/01/2003 "), (2, "NK", "00/00/0000"), (2, None, None), (3, "8", "31/02/2001")], "episode_id long, age string, born string")
    b = spark.createDataFrame([(4, 5, datetime.date(2001, 2, 3), " x")], "episode_id long, age int, born date, place string")
    merged = merge_extracts({"b": b, "a": a}, rules, schema)
    rows = sorted(tuple(r)[:4] for r in merged.collect() if r.episode_id != 2)
    assert rows == [(1, 7, datetime.date(2003, 1, 2), None), (3, 8, None, None), (4, 5, datetime.date(2001, 2, 3), " x")]
    assert sorted(map(tuple, unreadable_cells(merged).collect())) == [(2, "age", "NK"), (2, "born", "00/00/0000"), (3, "born", "31/02/2001")]
    with pytest.raises(ValueError, match="place"):
        merge_extracts({"b": b.drop("place")}, rules, schema)


def test_dimension_validation_rejects_bad_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    dimensions.validate_code_map(t.code_map)
    dimensions.validate_code_sets(t.code_sets)
    bad_map = t.code_map.unionByName(t.code_map.limit(1))
    assert dimensions.code_map_problems(bad_map)["repeated_codes"] == 1
    split = spark.createDataFrame([("A000", 1, 1), ("A001", 1, 2)], "code string, category int, stratum int")
    assert dimensions.code_map_problems(split)["split_categories"] == 1
    short = spark.createDataFrame([("A00", 1, 1)], "code string, category int, stratum int")
    assert dimensions.code_map_problems(short)["malformed_codes"] == 1
    gap = spark.createDataFrame([("s", "x", 1, "A1"), ("s", "y", 3, "B1")], "scheme string, condition string, position int, prefix string")
    assert dimensions.code_set_problems(gap)["position_gaps"] == 1
