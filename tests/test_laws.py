"""Laws the jobs promise, checked on rows built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cohort as C
from carelens.operators import features as FE

T0 = dt.datetime(2019, 1, 1, 12, 0, 0)


def _episode(eid, ts, codes):
    # Made-up episode deliveries for the test.
    return (eid, "1819", "p" * 32, eid, 1, 3, "PV001", dt.date(2018, 6, 1), dt.date(2018, 6, 5), "11", 50, "1",
            codes.split(",")[0], codes, None, ts)


def test_latest_delivery_laws(spark):
    rows = [
        _episode(1, T0, "A000"),
        _episode(1, T0 + dt.timedelta(days=30), "A000,B111"),
        _episode(2, T0, "C222"),
        _episode(2, T0, "C222"),
    ]
    df = spark.createDataFrame(rows, schemas.EPISODES)
    latest = C.latest_deliveries(df)
    got = sorted((r["episode_id"], r["codes"]) for r in latest.collect())
    assert got == [(1, "A000,B111"), (2, "C222")]
    # Running again on its own output returns the same rows.
    assert sorted(C.latest_deliveries(latest).collect()) == sorted(latest.collect())
    # Adding an older delivery changes nothing.
    older = spark.createDataFrame([_episode(1, T0 - dt.timedelta(days=5), "Z999")], schemas.EPISODES)
    assert sorted(C.latest_deliveries(df.unionByName(older)).collect()) == sorted(latest.collect())


def test_appending_a_code_never_removes_a_condition(spark):
    sets = spark.createDataFrame(
        [("charlson", "first", 1, "A00"), ("charlson", "second", 2, "B11"), ("charlson", "second", 2, "C220"),
         ("charlson", "third", 3, "A001")],
        schemas.CODE_SETS,
    )
    base = ["A000", "B110,D000", "E000", "C220,A001", "a000"]
    extra = ["B111", "A001", "C220", "X000", "A000"]
    cohort_rows = []
    for i, codes in enumerate(base):
        cohort_rows.append((i, codes))
        cohort_rows.append((100 + i, codes + "," + extra[i]))
    cohort = spark.createDataFrame(cohort_rows, "episode_id long, codes string")
    for c in schemas.FEATURE_BASE_COLUMNS:
        if c != "episode_id":
            cohort = cohort.withColumn(c, F.lit(1))
    out = {r["episode_id"]: r["conditions"] for r in FE.with_conditions(cohort, sets, "charlson").collect()}
    for i in range(len(base)):
        assert set(out[i]) <= set(out[100 + i])
    # Matching is case-sensitive, and conditions come in position order once each.
    assert out[4] == []
    assert out[3] == ["first", "second", "third"]
