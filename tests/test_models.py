"""Numerical checks of the per-stratum fits against small NumPy solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators import patterns as P
from carelens.plans import model_jobs as MJ


def _newton(X, y, lam, wts=None, penalise_all=False, iters=100):
    w = np.zeros(X.shape[1])
    wts = np.ones(len(y)) if wts is None else wts
    reg = np.full(X.shape[1], lam)
    reg[0] = lam if penalise_all else 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (wts * (p - y)) + reg * w
        H = X.T @ (X * (wts * p * (1 - p))[:, None]) + np.diag(reg)
        step = np.linalg.lstsq(H, g, rcond=None)[0]
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


@pytest.fixture(scope="module")
def design(spark, small_dir):
    d, space = MJ.design_with_folds(spark, small_dir, "charlson")
    rows = d.where(F.col("split") == "train").select("stratum", "active_idx", "label").collect()
    return rows, space


def _matrix(rows, stratum, d):
    sel = [r for r in rows if r["stratum"] == stratum]
    X = np.zeros((len(sel), d + 1))
    X[:, 0] = 1
    for n, r in enumerate(sel):
        for i in r["active_idx"]:
            X[n, i + 1] = 1
    return X, np.array([r["label"] for r in sel], dtype=float)


def test_ridge_matches_numpy(spark, small_dir, design):
    rows, space = design
    out = MJ.fit_ridge_by_stratum(spark, small_dir).collect()
    coef = {(r["stratum"], r["feature"]): r["coef"] for r in out}
    names = ["(intercept)", *space.names]
    strata = sorted({r["stratum"] for r in rows})
    assert {s for s, _ in coef} == set(strata)
    for s in strata:
        X, y = _matrix(rows, s, len(space.names))
        if 0 < y.sum() < len(y):
            w = _newton(X, y, 1.0)
            for j, name in enumerate(names):
                assert abs(coef[(s, name)] - w[j]) <= max(1e-3 * abs(w[j]), 1e-6), (s, name)


def test_lasso_optimality(spark, small_dir, design):
    rows, space = design
    out = MJ.fit_lasso_by_stratum(spark, small_dir).collect()
    names = ["(intercept)", *space.names]
    by = {}
    for r in out:
        by.setdefault(r["stratum"], {})[r["feature"]] = (r["coef"], r["objective"])
    for s, coefs in by.items():
        X, y = _matrix(rows, s, len(space.names))
        if not 0 < y.sum() < len(y):
            continue
        w = np.array([coefs[n][0] for n in names])
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y)
        assert abs(g[0]) < 1e-3
        for j in range(1, len(w)):
            if w[j] != 0:
                assert abs(g[j] + np.sign(w[j])) < 1e-3
            else:
                assert abs(g[j]) <= 1 + 1e-3
        obj = np.sum(np.logaddexp(0, X @ w) - y * (X @ w)) + np.abs(w[1:]).sum()
        assert abs(obj - coefs["age_band"][1]) <= 1e-4 * abs(obj)


def test_platt_matches_numpy(spark, small_dir):
    from carelens.plans.metric_jobs import training_rows

    out = {r["stratum"]: (r["a"], r["b"]) for r in MJ.platt_calibration_by_stratum(spark, small_dir).collect()}
    rows = training_rows(spark, small_dir).where("stratum is not null").select("stratum", "age_band", "died").collect()
    for s, (a, b) in out.items():
        sel = [r for r in rows if r["stratum"] == s]
        sv = np.array([r["age_band"] for r in sel], dtype=float)
        y = np.array([r["died"] for r in sel], dtype=float)
        if len(set(sv)) < 2:
            assert a is None and b is None
            continue
        P, N = y.sum(), len(y) - y.sum()
        t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))
        X = np.column_stack([np.ones(len(sv)), sv])
        # Soft targets as two weighted rows each.
        w = _newton(np.vstack([X, X]), np.concatenate([np.ones(len(y)), np.zeros(len(y))]), 0.0, np.concatenate([t, 1 - t]))
        assert abs(a - (-w[1])) <= 1e-4 * max(abs(w[1]), 1e-6) + 1e-9
        assert abs(b - (-w[0])) <= 1e-4 * max(abs(w[0]), 1e-6) + 1e-9


def test_grid_and_cv_shapes(spark, small_dir):
    g = MJ.grid_search_ridge(spark, small_dir)
    rows = g.collect()
    assert rows and all(r["rank"] >= 1 for r in rows)
    per = {}
    for r in rows:
        per.setdefault(r["stratum"], []).append(r)
    assert all(len(v) == 4 and any(x["best"] for x in v) for v in per.values())
    cv = MJ.cross_validate_ridge(spark, small_dir).collect()
    assert cv and all(0 <= r["fold"] <= 4 for r in cv)
    d, _ = MJ.design_with_folds(spark, small_dir, "charlson")
    with_rows = {(r["stratum"], r["fold"]) for r in d.where("split = 'train'").select("stratum", "fold").distinct().collect()}
    assert {(r["stratum"], r["fold"]) for r in cv} == with_rows and len(cv) == len(with_rows)


def test_squared_hinge_matches_numpy(spark):
    from carelens.operators import linear as L

    rng = np.random.default_rng(1)
    rows = []
    for r in range(300):
        x = (rng.random(4) < 0.5).astype(int)
        y = int(rng.random() < 1 / (1 + np.exp(-(x @ np.array([1.5, -1.0, 0.5, 0.0]) - 0.5))))
        rows.append((0, [int(i) for i in np.nonzero(x)[0]], y))
    df = spark.createDataFrame(rows, "g int, active_idx array<int>, label int")
    fit = L.fit_logistic(spark, L.compress(df, ["g"]), ["g"], 5, L.Penalty("l2", loss="squared_hinge"), c=1.0).first()
    X = np.array([[1] + [1 if i in a else 0 for i in range(4)] for _, a, _ in rows], dtype=float)
    s = np.array([1.0 if y == 1 else -1.0 for *_, y in rows])
    w = np.zeros(5)
    for _ in range(100):
        m = X @ w
        act = (s * m) < 1
        g = -2 * X[act].T @ (s[act] * (1 - s[act] * m[act]))
        g[1:] += w[1:]
        H = 2 * X[act].T @ X[act]
        H[1:, 1:] += np.eye(4)
        step = np.linalg.solve(H, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    assert np.max(np.abs(np.array(fit["w"]) - w)) < 1e-6


def test_polynomial_ridge_matches_numpy(spark, small_dir, design):
    rows, space = design
    d = len(space.names)
    terms = MJ.polynomial_term_names(space.names)
    out = MJ.fit_polynomial_ridge_by_stratum(spark, small_dir).collect()
    by = {}
    for r in out:
        by.setdefault(r["stratum"], {})[r["term"]] = r["coef"]
    # The largest two-class stratum, checked against a dense NumPy solve.
    counts = {}
    for r in rows:
        counts.setdefault(r["stratum"], []).append(r["label"])
    s = max((k for k, v in counts.items() if 0 < sum(v) < len(v)), key=lambda k: len(counts[k]))
    sel = [r for r in rows if r["stratum"] == s]
    X = np.zeros((len(sel), len(terms) + 1))
    X[:, 0] = 1
    for n, r in enumerate(sel):
        a = sorted(r["active_idx"])
        for x in a:
            X[n, 1 + terms.index(space.names[x])] = 1
            X[n, 1 + terms.index(space.names[x] + "^2")] = 1
            for y in a:
                if y > x:
                    X[n, 1 + terms.index(space.names[x] + " " + space.names[y])] = 1
    y = np.array([r["label"] for r in sel], dtype=float)
    w = _newton(X, y, 0.1)
    for j, name in enumerate(["(intercept)", *terms]):
        if name in by[s]:
            assert abs(by[s][name] - w[j]) <= max(1e-3 * abs(w[j]), 1e-6), name
        else:
            assert X[:, j].sum() == 0


def _lasso(X, y):
    """L1-penalised fit by small steps, each followed by shrinking all but the intercept."""
    w, rate = np.zeros(X.shape[1]), 4 / np.linalg.norm(X, 2) ** 2
    for _ in range(5000):
        w = w - rate * X.T @ (1 / (1 + np.exp(-X @ w)) - y)
        w[1:] = np.sign(w[1:]) * np.maximum(np.abs(w[1:]) - rate, 0)
    return w


def test_mean_fold_coefficients_match_numpy(spark):
    rng = np.random.default_rng(12)
    n, width = 200, 3
    X = rng.random((n, width)) < 0.5
    y = (rng.random(n) < 0.2 + 0.4 * X[:, 0]).astype(float)
    fold = np.arange(n) % 5
    rows = [(1, "train", int(fold[i]), [int(j) for j in np.flatnonzero(X[i])], int(y[i]), int(1 - y[i])) for i in range(n)]
    rows += [(2, "train", 0, [1], 1, 0)]  # one death: the fit without its fold has no rows, the others one class
    counts = spark.createDataFrame(rows, "stratum int, split string, fold int, active_idx array<int>, pos long, neg long")
    names = ["a", "b", "c"]
    found = MJ.mean_fold_coefficients(spark, counts, names, {"ridge_coef": "l2", "lasso_coef": "l1"}).collect()
    ridge = {(r["stratum"], r["feature"]): r["ridge_coef"] for r in found}
    assert len(found) == 2 * (width + 1)
    M = np.column_stack([np.ones(n), X]).astype(float)
    want = np.mean([_newton(M[fold != k], y[fold != k], 1.0) for k in range(5)], axis=0)
    assert [ridge[1, f] for f in ["(intercept)", *names]] == pytest.approx(want, abs=1e-6)
    lasso = {(r["stratum"], r["feature"]): r["lasso_coef"] for r in found}
    want = np.mean([_lasso(M[fold != k], y[fold != k]) for k in range(5)], axis=0)
    assert [lasso[1, f] for f in ["(intercept)", *names]] == pytest.approx(want, abs=1e-4)
    for coefs in (ridge, lasso):
        assert [coefs[2, f] for f in ["(intercept)", *names]] == pytest.approx([4 / 5 * np.log(3), 0, 0, 0])
