"""Trees, calibrated ensembles and experiments on small made-up designs, against brute force."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators import linear as L
from carelens.operators import newton
from carelens.operators import patterns as P
from carelens.operators import splits as S
from carelens.operators.features import FeatureSpace
from carelens.plans import model_jobs as MJ

FEATURES = 10  # the base and one-hot inputs, without flags


def _newton(X, up, down, lam):
    w = np.zeros(X.shape[1])
    reg = np.r_[0.0, np.full(X.shape[1] - 1, lam)]
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        H = X.T @ (X * ((up + down) * p * (1 - p))[:, None]) + np.diag(reg)
        step = np.linalg.lstsq(H, X.T @ ((up + down) * p - up) + reg * w, rcond=None)[0]
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def _cut(labels, k=5):
    """Folds of rows in order: each class cut into consecutive parts, larger parts first."""
    fold = np.zeros(len(labels), dtype=int)
    for c in (0, 1):
        for i, part in enumerate(np.array_split(np.flatnonzero(labels == c), k)):
            fold[part] = i
    return fold


def _calibrated(X, y, fold, rows):
    """Mean of the fold-calibrated ridge probabilities of ``rows``."""
    found = []
    for k in range(5):
        w = _newton(X[fold != k], y[fold != k], 1 - y[fold != k], 1.0)
        s, t = X[fold == k] @ w, y[fold == k]
        p, n = t.sum(), (1 - t).sum()
        target = np.where(t == 1, (p + 1) / (p + 2), 1 / (n + 2))
        varies = np.ptp(s) >= 1e-6
        v = _newton(np.column_stack([np.ones(len(s)), s * varies]), target, 1 - target, 0.0)
        found.append(1 / (1 + np.exp(-(v[0] + v[1] * varies * (rows @ w)))))
    return np.mean(found, axis=0)


@pytest.fixture(scope="module")
def people():
    rng = np.random.default_rng(4)
    X = rng.random((120, FEATURES)) < 0.4
    y = (rng.random(120) < np.where(X[:, 0], 0.6, 0.25)).astype(int)
    return X, y, np.arange(120) >= 90


@pytest.fixture(scope="module")
def design(spark, people):
    X, y, held = people
    rows = [(i, 7, "test" if held[i] else "train", int(y[i]), [int(j) for j in np.flatnonzero(X[i])]) for i in range(len(y))]
    rows += [(500 + i, 8, "train", 0, [1]) for i in range(6)]  # nobody died
    rows += [(600 + i, 9, "test", i % 2, [2]) for i in range(4)]  # nothing to learn from
    df = spark.createDataFrame(rows, "episode_id long, stratum int, split string, label int, active_idx array<int>")
    train = S.stratified_folds(df.where("split = 'train'"), ["stratum"], "label", "episode_id", inner=True)
    test = df.where("split = 'test'").select("*", F.lit(None).cast("int").alias("fold"), F.lit(None).cast("array<int>").alias("inner_folds"))
    return P.stored(train.unionByName(test), "made-up-design")


def test_inner_folds_cut_the_rest_again(design, people):
    _, y, held = people
    y = y[~held]
    fold = _cut(y)
    for r in design.where("stratum = 7 and split = 'train'").collect():
        i = r["episode_id"]
        assert r["fold"] == fold[i]
        for o in range(5):
            rest = np.flatnonzero(fold != o)
            want = None if fold[i] == o else int(_cut(y[rest])[np.searchsorted(rest, i)])
            assert r["inner_folds"][o] == want


def test_calibrated_ensembles_match_brute_force(spark, design, people):
    X, y, held = people
    ones = np.column_stack([np.ones(len(y)), X]).astype(float)
    train, fold = ones[~held], _cut(y[~held])
    found = P.calibrated_ensembles(
        spark, P.count_patterns(design), MJ.linear_scores(spark, FEATURES + 1), MJ.sigmoids(spark)
    ).where("stratum = 7").collect()
    got = {(r["outer"], tuple(r["active_idx"])): r["probability"] for r in found}
    for outer in (P.WHOLE, 0, 3):
        use = fold != outer
        labels = y[~held][use]
        rows = ones if outer == P.WHOLE else train
        want = _calibrated(train[use], labels, _cut(labels), rows)
        for x, p in zip(rows, want):
            assert abs(got[outer, tuple(np.flatnonzero(x[1:]))] - p) < 1e-6


def test_an_experiment_of_small_strata_needs_few_jobs(spark, design):
    counts = P.count_patterns(design)
    spark.sparkContext.setJobGroup("ensembles", "one ensemble for each stratum")
    P.calibrated_ensembles(spark, counts, MJ.linear_scores(spark, FEATURES + 1, "l1"), MJ.sigmoids(spark)).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("ensembles")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 15


def _plain_boost(X, y, depth, rate, trees):
    """Boosted trees grown node by node."""
    margin = np.zeros(len(y))

    def best(rows, g, h):
        def worth(at):
            return g[at].sum() ** 2 / (h[at].sum() + 1)

        gains = [-1.0 if min(h[rows & X[:, f]].sum(), h[rows & ~X[:, f]].sum()) < 1
                 else worth(rows & X[:, f]) + worth(rows & ~X[:, f]) - worth(rows) for f in range(X.shape[1])]
        return int(np.argmax(gains)), max(gains)

    def grow(rows, level, g, h):
        f, gain = best(rows, g, h)
        if level == depth or gain <= 1e-12:
            margin[rows] -= rate * g[rows].sum() / (h[rows].sum() + 1)
        else:
            grow(rows & ~X[:, f], level + 1, g, h)
            grow(rows & X[:, f], level + 1, g, h)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grow(np.ones(len(y), dtype=bool), 0, p - y, p * (1 - p))
    return margin


def test_scores_of_one_class_have_a_flat_sigmoid():
    a, b = newton.sigmoid(np.array([-3.1, 0.2, 1.7]), np.zeros(3), np.array([1.0, 2.0, 4.0]))
    assert a == 0 and abs(1 / (1 + np.exp(b)) - 1 / 9) < 1e-12


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_folds_do_not_depend_on_how_limits_fall_into_blocks(spark):
    # Orders far apart fill many blocks; a third of the rows share one order, so limits fall between equals.
    rows = [(7 if i < 200 else 8, int(i % 3 == 0), 40_000 * (i if i % 200 < 130 else i - i % 200 + 130)) for i in range(203)]
    df = spark.createDataFrame(rows, "stratum int, label int, episode_id long")
    ranked = S.stratified_folds(df, ["stratum"], "label", "episode_id")
    limited = S.stratified_folds(df, ["stratum"], "label", "episode_id", inner=True)
    assert sorted(ranked.collect()) == sorted(limited.drop("inner_folds").collect())
    assert "Window" not in _plan(limited)
    kept = limited.where("fold != 1").groupBy("stratum", "label", F.col("inner_folds")[1].alias("k")).count().where("stratum = 7").collect()
    for label in (0, 1):
        sizes = [n for _, n in sorted((r["k"], r["count"]) for r in kept if r["label"] == label)]
        assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[4] <= 1


def test_linear_models_are_fitted_once(spark, design):
    # The result is read from a file, so counting it and joining it fits nothing again.
    train = P.count_patterns(design).where("split = 'train'")
    assert "FlatMapGroups" not in _plan(MJ.fit_patterns(spark, train, ["stratum"], FEATURES + 1, L.Penalty("l1")))
