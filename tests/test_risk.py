"""Risks of recent discharges and the gain from area deprivation, against brute force."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.plans import model_jobs as MJ
from carelens.plans import risk_jobs as R
from carelens.session import workspace
from carelens.sources.tables import publish, read_published
from support import assert_same, duck
from test_models import _newton


def _ranking(y, p):
    """Average precision and ROC AUC, threshold by threshold and pair by pair."""
    p = np.round(p, 9)
    steps = [(y[p >= t].sum(), (p >= t).sum(), y[p == t].sum()) for t in np.unique(p)]
    ap = sum(new * tp / n for tp, n, new in steps) / y.sum()
    dead, alive = p[y == 1][:, None], p[y == 0][None, :]
    return ap, ((dead > alive) + 0.5 * (dead == alive)).mean()


def test_deprivation_gains_match_brute_force(spark):
    rng = np.random.default_rng(9)
    n, width = 160, 4
    X = rng.random((n, width)) < 0.4
    imd = rng.integers(0, 13, n)  # 0, 11 and 12 are no deciles
    y = (rng.random(n) < 0.2 + 0.4 * X[:, 1] + 0.03 * imd).astype(float)
    test = np.arange(n) % 3 == 0
    rows = [(7, "test" if test[i] else "train", int(y[i]), [int(j) for j in np.flatnonzero(X[i])], int(imd[i]) or None) for i in range(n)]
    rows += [(8, "train", 1, [0], 3), (9, "test", 0, [0], 3)]  # nothing to score, nothing to learn from
    df = spark.createDataFrame(rows, "stratum int, split string, label int, active_idx array<int>, imd_decile int")
    found = R.deprivation_gains(spark, df, width).collect()
    assert [r["stratum"] for r in found] == [7]
    base = np.column_stack([np.ones(n), X]).astype(float)
    wide = np.column_stack([base, imd[:, None] == np.arange(1, 11)]).astype(float)
    for name, M in (("base", base), ("imd", wide)):
        p = 1 / (1 + np.exp(-M[test] @ _newton(M[~test], y[~test], 1.0)))
        assert (found[0][f"{name}_average_precision"], found[0][f"{name}_roc_auc"]) == pytest.approx(_ranking(y[test], p), abs=1e-6)
    assert (found[0]["test_rows"], found[0]["test_deaths"]) == (test.sum(), y[test].sum())


def test_recent_discharges_keep_their_models(spark, small_dir):
    models = R.keep_risk_models(spark, small_dir)
    first = R.score_recent_discharges(spark, small_dir, models)
    assert_same(first.drop("probability"), duck(small_dir), R.RECENT_DISCHARGES_SQL)
    rows = sorted(first.collect())
    assert rows == sorted(R.score_recent_discharges(spark, small_dir, models).collect())
    known = {r["stratum"] for r in read_published(spark, models).collect()}
    assert all((r["probability"] is not None) == (r["stratum"] in known) for r in rows)
    assert all(0 < r["probability"] < 1 for r in rows if r["probability"] is not None)

    other = workspace(spark, "other-models")
    publish(read_published(spark, models).withColumn("inputs", F.slice("inputs", 1, 3)), other)
    with pytest.raises(ValueError, match="fit them again"):
        R.score_recent_discharges(spark, small_dir, other)


def test_excess_levels_match_a_day_by_day_sum(spark):
    rng = np.random.default_rng(4)
    start = dt.date(2019, 4, 1)
    rows = []
    for provider, death_rate in (("A", 0.1), ("B", 0.5), (None, 0.3)):
        for day in rng.integers(0, 60, 300):
            rows.append((provider, start + dt.timedelta(int(day)), int(rng.random() < death_rate), float(rng.uniform(0.02, 0.2))))
    found = R.excess_levels(spark.createDataFrame(rows, "provider string, discharge_date date, label int, probability double"), 3.0).collect()
    days = defaultdict(list)
    for provider, day, label, p in rows:
        days[provider, day].append((label, p))
    assert len(found) == len(days)
    level = defaultdict(float)
    for r in sorted(found, key=lambda r: r["discharge_date"]):
        of_day = days[r["provider"], r["discharge_date"]]
        level[r["provider"]] = max(0.0, level[r["provider"]] + sum(label * math.log(2) - math.log(1 + p) for label, p in of_day))
        assert r["level"] == pytest.approx(level[r["provider"]], abs=1e-9)
        assert (r["episodes"], r["deaths"]) == (len(of_day), sum(label for label, _ in of_day))
        assert r["alert"] == (level[r["provider"]] >= 3.0)
    assert {r["provider"] for r in found if r["alert"]} >= {"B"}


def test_monitored_days_add_up_to_the_provider_totals(spark, small_dir):
    days = R.monitor_provider_mortality(spark, small_dir).groupBy("provider").agg(*[F.sum(c) for c in ("episodes", "deaths", "expected")])
    totals = MJ.provider_observed_expected(spark, small_dir).select("provider", "episodes", "observed", "expected")
    found, want = (sorted(map(tuple, df.collect())) for df in (days, totals))
    assert [r[:3] for r in found] == [r[:3] for r in want] and found
    assert [r[3] for r in found] == pytest.approx([r[3] for r in want])
