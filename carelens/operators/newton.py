"""Penalised linear models whose patterns one task can hold.

Patterns of active inputs stay sparse: a Newton step visits the pairs of inputs that are active
together, not every pair there is.  Several fits that weigh the same patterns differently, such as
those of cross-validation folds, share them.
"""

from __future__ import annotations

import numpy as np

# Pairs of inputs kept between steps, and pairs made at once where there are more.
PAIRS_KEPT = 12_000_000
PAIRS_AT_ONCE = 2_000_000


class Inputs:
    """Patterns as a sparse matrix; each has at least the intercept, input 0."""

    def __init__(self, starts: np.ndarray, at: np.ndarray, values: np.ndarray | None = None):
        """``starts`` holds where each pattern's inputs begin in ``at``, and their end."""
        self.used, at = np.unique(at, return_inverse=True)
        self.at, self.values = at.astype(np.int64), values
        self.starts, self.sizes = starts[:-1], np.diff(starts)
        self.kept = None

    @classmethod
    def of_features(cls, sizes: np.ndarray, features: np.ndarray) -> Inputs:
        """Patterns of ``sizes`` active features each; feature i becomes input i + 1."""
        ends = np.cumsum(sizes + 1)
        at = np.zeros(len(features) + len(sizes), np.int64)
        is_feature = np.ones(len(at), bool)
        is_feature[ends - sizes - 1] = False
        at[is_feature] = features + 1
        return cls(np.append(0, ends), at)

    def margins(self, w: np.ndarray) -> np.ndarray:
        terms = w[self.at] if self.values is None else w[self.at] * self.values
        return np.add.reduceat(terms, self.starts)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum of the patterns' ``amounts`` for each input."""
        terms = np.repeat(amounts, self.sizes)
        return np.bincount(self.at, terms if self.values is None else terms * self.values, len(self.used))

    def _pairs(self):
        for size in np.unique(self.sizes):
            rows = np.flatnonzero(self.sizes == size)
            left, right = np.triu_indices(size)
            step = max(1, PAIRS_AT_ONCE // len(left))
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                places = self.starts[part][:, None] + np.arange(size)
                at = self.at[places]
                product = None
                if self.values is not None:
                    x = self.values[places]
                    product = (x[:, left] * x[:, right]).ravel()
                yield part, len(left), (at[:, left] * len(self.used) + at[:, right]).ravel(), product

    def products(self, amounts: np.ndarray) -> np.ndarray:
        """Sum of the patterns' ``amounts`` for each pair of inputs."""
        if self.kept is None and (self.sizes * (self.sizes + 1) // 2).sum() <= PAIRS_KEPT:
            self.kept = list(self._pairs())
        n = len(self.used)
        total = np.zeros(n * n)
        for rows, pairs, code, product in self.kept or self._pairs():
            terms = np.repeat(amounts[rows], pairs)
            total += np.bincount(code, terms if product is None else terms * product, n * n)
        total = total.reshape(n, n)
        return total + total.T - np.diag(np.diag(total))


def _loss(kind: str, m: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> float:
    if kind == "squared_hinge":
        return float(pos @ np.maximum(1 - m, 0) ** 2 + neg @ np.maximum(1 + m, 0) ** 2)
    return float(pos @ np.logaddexp(0, -m) + neg @ np.logaddexp(0, m))


def _slopes(kind: str, m: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss by each margin."""
    if kind == "squared_hinge":
        return 2 * neg * np.maximum(1 + m, 0) - 2 * pos * np.maximum(1 - m, 0), 2 * pos * (m < 1) + 2 * neg * (m > -1)
    p = 1 / (1 + np.exp(-np.clip(m, -700, 700)))
    return (pos + neg) * p - pos, (pos + neg) * p * (1 - p)


def lasso_step(g: np.ndarray, H: np.ndarray, w: np.ndarray, lam: float) -> np.ndarray:
    """The ``z`` that minimises g.(z - w) + (z - w)'H(z - w)/2 + lam * |z|, the first entry free.

    The weights other than zero are solved for with their signs held.  One that would change its
    sign leaves at zero; when none does, the zero weight with the steepest slope joins.
    """
    # A trace of curvature around w keeps equal inputs solvable and leaves the minimum of the fit where it is.
    H = H + np.diag(np.full(len(w), 1e-9 * max(H.diagonal().max(), 1e-300)))
    b, z, signs = g - H @ w, w.copy(), np.sign(w)
    signs[0] = 0.0
    active = w != 0
    active[0] = True
    for _ in range(20 * len(w) + 100):
        on = np.flatnonzero(active)
        goal = np.linalg.solve(H[np.ix_(on, on)], -b[on] - lam * signs[on])
        crossing = np.flatnonzero(signs[on] * goal < 0)
        if len(crossing):
            now = z[on]
            shares = now[crossing] / (now[crossing] - goal[crossing])
            first = crossing[shares.argmin()]
            z[on] = now + shares.min() * (goal - now)
            z[on[first]], active[on[first]], signs[on[first]] = 0.0, False, 0.0
            continue
        z[on] = goal
        slope = H @ z + b
        excess = np.where(active, 0.0, np.abs(slope) - lam)
        new = excess.argmax()
        if excess[new] <= 1e-10 * max(lam, 1.0):
            break
        active[new], signs[new] = True, -np.sign(slope[new])
    return z


def fit(x: Inputs, pos: np.ndarray, neg: np.ndarray, kind: str = "l2", c: float = 1.0, loss: str = "logistic",
        max_iter: int = 100, tol: float = 1e-9) -> tuple[np.ndarray, float, int, bool]:
    """Weights of the inputs ``x.used``, the objective, the steps taken and whether they converged.

    Patterns weigh ``pos`` deaths and ``neg`` survivors; those without either have no say.  Where all
    rows are of one class the logistic intercept has no minimum: it is log((P + 1/2) / (N + 1/2)), alone.
    """
    lam = 0.0 if kind == "none" or not np.isfinite(c) else 1.0 / c
    w = np.zeros(len(x.used))
    P, N = pos.sum(), neg.sum()
    w[0] = np.log((P + 0.5) / (N + 0.5))

    def penalty(w: np.ndarray) -> float:
        return lam * float(np.abs(w[1:]).sum() if kind == "l1" else w[1:] @ w[1:] / 2)

    m = x.margins(w)
    objective = _loss(loss, m, pos, neg) + penalty(w)
    if loss == "logistic" and (P <= 0 or N <= 0):
        return w, objective, 0, True
    on = np.arange(len(w)) if x.values is not None else np.flatnonzero(x.sums((pos + neg > 0).astype(float)))
    reg = np.full(len(on), lam)
    reg[0] = 0.0
    for step in range(1, max_iter + 1):
        first, second = _slopes(loss, m, pos, neg)
        g, H = x.sums(first)[on], x.products(second)[np.ix_(on, on)]
        if kind == "l1":
            way = lasso_step(g, H, w[on], lam) - w[on]
        else:
            A, rhs = H + np.diag(reg), -g - reg * w[on]
            try:
                way = np.linalg.solve(A, rhs)
            except np.linalg.LinAlgError:
                way = np.linalg.lstsq(A, rhs, rcond=None)[0]
        whole = np.zeros_like(w)
        whole[on] = way
        slope, length = x.margins(whole), 1.0
        for _ in range(40):
            found = _loss(loss, m + length * slope, pos, neg) + penalty(w + length * whole)
            if found <= objective + 1e-12 * max(1.0, abs(objective)):
                break
            length /= 2
        gain, objective = objective - found, found
        w, m = w + length * whole, m + length * slope
        if length * np.abs(way).max() < tol or abs(gain) <= 1e-15 * max(1.0, abs(objective)):
            return w, objective, step, True
    return w, objective, max_iter, False


def sigmoid(score: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> tuple[float, float]:
    """Platt scaling of scores with ``pos`` deaths and ``neg`` survivors each: a and b of 1 / (1 + exp(a * score + b)).

    Where scores hardly vary or all rows are of one class, a is 0: no score tells more than another.
    """
    P, N = pos.sum(), neg.sum()
    up, down = (P + 1) / (P + 2), 1 / (N + 2)
    dead, alive = pos * up + neg * down, pos * (1 - up) + neg * (1 - down)
    if np.ptp(score) < 1e-6 or P == 0 or N == 0:
        return 0.0, float(-np.log(dead.sum() / alive.sum()))
    # Two inputs for every score: the intercept and the score itself.
    n = len(score)
    x = Inputs(np.arange(0, 2 * n + 1, 2), np.tile([0, 1], n), np.column_stack([np.ones(n), score]).ravel())
    w = fit(x, dead, alive, "none")[0]
    return float(-w[1]), float(-w[0])
