"""Penalised logistic regression for many models at once.

Every fit (a stratum, a cross-validation fold, a penalty value...) is
identified by its ``keys``.  Fits of up to ``LOCAL_PATTERNS`` patterns, of
which there are many, are solved side by side in tasks of their own
(``carelens.operators.newton``).  Larger fits advance together by damped
Newton steps; one step is one Spark aggregation over all of them:

1. Training rows are compressed once to distinct (fit, active features)
   patterns with positive and negative weights.  For binary inputs this is an
   exact sufficient statistic, and it is what each iteration scans.  The
   compressed table is written to the checkpoint folder, cutting lineage.
2. Each iteration joins the current coefficients (a table of #fits x
   #features doubles) to the patterns, computes each pattern's probability,
   and sums the gradient, the Hessian (pairs of features active in the same
   pattern) and the loss of each fit: first with NumPy inside each batch of
   patterns, then across partitions.
3. Each fit's Newton system is solved in a cogrouped pandas function whose
   input is bounded by the number of features, never by rows.  L2 fits solve
   the regularised system; L1 fits solve the proximal subproblem on the
   weights that are not zero.  A step that raises the objective is halved.

Converged fits leave the working set, so later iterations scan less.
The objective is the summed log-loss plus ||w||^2 / (2C) (L2) or
||w||_1 / C (L1); the intercept is not penalised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators import newton
from carelens.operators.joins import bounded_broadcast
from carelens.session import stored, workspace

# Fits of up to this many patterns are solved by one task each, larger ones by Spark.
LOCAL_PATTERNS = 2_000_000
# Fits x parameters above this many doubles are joined by shuffle (about 400 MB).
MAX_BROADCAST_DOUBLES = 50_000_000


@dataclass(frozen=True)
class Penalty:
    kind: str  # "l2", "l1" or "none"
    max_iter: int = 100
    tol: float = 1e-9
    loss: str = "logistic"  # or "squared_hinge" (a linear support vector machine)


def softplus(x: Column) -> Column:
    """log(1 + exp(x)), stable for large |x|."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def compress(rows: DataFrame, keys: list[str], idx: str = "active_idx", label: str = "label",
             pos_weight: Column | None = None, neg_weight: Column | None = None, values: str | None = None) -> DataFrame:
    """Distinct (fit, pattern) rows with summed positive and negative weight.

    ``idx`` holds 0-based feature indices; the intercept becomes parameter 0
    and feature i parameter i + 1.  ``values`` optionally names a matching
    array of feature values (binary inputs omit it).
    """
    pw = pos_weight if pos_weight is not None else F.when(F.col(label) == 1, 1.0).otherwise(0.0)
    nw = neg_weight if neg_weight is not None else F.when(F.col(label) == 1, 0.0).otherwise(1.0)
    params = F.concat(F.array(F.lit(0)), F.transform(F.col(idx), lambda i: i + 1))
    cols = [*keys, params.alias("idx")]
    group = [*keys, "idx"]
    if values is not None:
        cols.append(F.concat(F.array(F.lit(1.0)), F.col(values).cast("array<double>")).alias("val"))
        group.append("val")
    return rows.select(*cols, pw.alias("_pw"), nw.alias("_nw")).groupBy(*group).agg(
        F.sum("_pw").alias("pos"), F.sum("_nw").alias("neg")
    )


def margin(w: Column, idx: Column, val: Column | None = None) -> Column:
    """Linear predictor of a pattern: sum of the coefficients of its parameters."""
    if val is None:
        return F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.element_at(w, i + 1))
    z = F.arrays_zip(idx.alias("i"), val.alias("v"))
    return F.aggregate(z, F.lit(0.0), lambda acc, e: acc + F.element_at(w, e["i"] + 1) * e["v"])


def _loss_terms(loss_kind: str):
    """Per-pattern gradient and Hessian factors of the margin, and the loss.

    Logistic: weights ``pos`` and ``neg`` of deaths and survivors.  Squared
    hinge: pos * max(0, 1 - m)^2 + neg * max(0, 1 + m)^2, with the
    generalised Hessian of its piecewise quadratic.
    """
    m, pos, neg = F.col("m"), F.col("pos"), F.col("neg")
    if loss_kind == "squared_hinge":
        up = F.greatest(F.lit(1.0) - m, F.lit(0.0))
        down = F.greatest(F.lit(1.0) + m, F.lit(0.0))
        gc = -2.0 * pos * up + 2.0 * neg * down
        hc = 2.0 * pos * F.when(m < 1, 1.0).otherwise(0.0) + 2.0 * neg * F.when(m > -1, 1.0).otherwise(0.0)
        return gc, hc, pos * up * up + neg * down * down
    n = pos + neg
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return n * p - pos, n * p * (1 - p), pos * softplus(-m) + neg * softplus(m)


def _pair_sums(keys: list[str], n_params: int, has_val: bool):
    """A function of Arrow batches that sums gradient, Hessian and loss entries of each fit.

    Patterns with the same number of active features form a matrix, whose pairs of columns are the
    Hessian entries; one entry leaves a batch for each fit and pair, not for each pattern.
    """

    def sums(batches):
        for batch in batches:
            frame = batch.select(keys).to_pandas()
            fit = frame.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            lists = batch.column("idx")
            starts, idx = lists.offsets.to_numpy(), lists.values.to_numpy()
            val = batch.column("val").values.to_numpy() if has_val else None
            gc, hc, loss = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("gc", "hc", "loss"))
            width = np.diff(starts)
            # Columns 0 and 1 of an entry's code stand for the loss and the gradient.
            span = n_params + 2
            codes, amounts = [fit * n_params * span], [loss]
            for w in np.unique(width):
                rows = np.flatnonzero(width == w)
                at = starts[rows][:, None] + np.arange(w)
                i, x = idx[at].astype(np.int64), (val[at] if has_val else np.ones(at.shape))
                left, right = np.triu_indices(w)
                base = fit[rows][:, None] * n_params
                codes += [((base + i) * span + 1).ravel(), ((base + i[:, left]) * span + 2 + i[:, right]).ravel()]
                amounts += [(gc[rows][:, None] * x).ravel(), (hc[rows][:, None] * x[:, left] * x[:, right]).ravel()]
            code, place = np.unique(np.concatenate(codes), return_inverse=True)
            total = np.bincount(place, np.concatenate(amounts))
            first = np.unique(fit, return_index=True)[1]
            out = batch.select(keys).take(pa.array(first[code // (n_params * span)]))
            columns = [out.column(k) for k in keys]
            columns += [pa.array(code // span % n_params, pa.int32()), pa.array(code % span - 2, pa.int32()), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, "i", "j", "v"])

    return sums


def _with_coefficients(data: DataFrame, state: DataFrame, keys: list[str], n_doubles: int) -> DataFrame:
    """Join coefficients to patterns: broadcast up to a bound, by shuffle beyond it."""
    return data.join(F.broadcast(state) if n_doubles <= MAX_BROADCAST_DOUBLES else state, keys)


def _stats(data: DataFrame, state: DataFrame, keys: list[str], has_val: bool, loss_kind: str, n_params: int,
           n_fits: int) -> DataFrame:
    """Gradient (j = -1), Hessian and loss (j = -2) entries of every fit at its coefficients."""
    joined = _with_coefficients(data, state.select(*keys, "w"), keys, n_fits * n_params)
    extra = ["val"] if has_val else []
    m = margin(F.col("w"), F.col("idx"), F.col("val") if has_val else None)
    joined = joined.select(*keys, "idx", *extra, "pos", "neg", m.alias("m"))
    gc, hc, loss = _loss_terms(loss_kind)
    factors = joined.select(*keys, "idx", *extra, gc.alias("gc"), hc.alias("hc"), loss.alias("loss"))
    schema = T.StructType(
        [data.schema[k] for k in keys]
        + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType())]
    )
    entries = factors.mapInArrow(_pair_sums(keys, n_params, has_val), schema)
    return entries.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def _penalty_value(kind: str, lam: float, w: np.ndarray) -> float:
    if kind == "l2":
        return 0.5 * lam * float(np.dot(w[1:], w[1:]))
    if kind == "l1":
        return lam * float(np.abs(w[1:]).sum())
    return 0.0


def _solve_one(kind: str, tol: float, st: dict, i: np.ndarray, j: np.ndarray, v: np.ndarray) -> dict:
    """One damped Newton (or proximal Newton) step of one fit from its
    aggregated loss, gradient and Hessian entries."""
    w = np.asarray(st["w"], dtype=float)
    w_prev = np.asarray(st["w_prev"], dtype=float)
    c = float(st["c"])
    lam = 0.0 if kind == "none" or not np.isfinite(c) else 1.0 / c
    n = len(w)
    loss = float(v[j == -2].sum())
    g = np.zeros(n)
    gm = j == -1
    np.add.at(g, i[gm], v[gm])
    H = np.zeros((n, n))
    hm = j >= 0
    np.add.at(H, (i[hm], j[hm]), v[hm])
    H = H + np.triu(H, 1).T
    present = np.unique(i[hm])
    obj = loss + _penalty_value(kind, lam, w)
    f_prev = float(st["f_prev"])
    out = dict(st)
    if np.isfinite(f_prev) and obj > f_prev + 1e-12 * max(1.0, abs(f_prev)) and int(st["halvings"]) < 40:
        # The last step raised the objective: retreat half way.
        w_new = 0.5 * (w + w_prev)
        out["halvings"] = int(st["halvings"]) + 1
        out["w_prev"] = w_prev.tolist()
        out["f_prev"] = f_prev
    else:
        if kind == "l1":
            w_new = w.copy()
            w_new[present] = newton.lasso_step(g[present], H[np.ix_(present, present)], w[present], lam)
        else:
            reg = np.full(n, lam)
            reg[0] = 0.0
            P = present
            A = H[np.ix_(P, P)] + np.diag(reg[P])
            rhs = g[P] + reg[P] * w[P]
            try:
                delta = np.linalg.solve(A, rhs)
            except np.linalg.LinAlgError:
                delta = np.linalg.lstsq(A, rhs, rcond=None)[0]
            w_new = w.copy()
            w_new[P] = w[P] - delta
        out["halvings"] = 0
        out["w_prev"] = w.tolist()
        out["f_prev"] = obj
        small_gain = np.isfinite(f_prev) and 0.0 <= f_prev - obj <= 1e-13 * max(1.0, abs(obj))
        out["converged"] = bool(np.max(np.abs(w_new - w)) < tol or small_gain)
    out["step"] = float(np.max(np.abs(w_new - w))) if n else 0.0
    out["w"] = w_new.tolist()
    out["objective"] = obj
    out["iterations"] = int(st["iterations"]) + 1
    return out


def _newton_update_factory(kind: str, tol: float, keys: list[str], columns: list[str]):
    """A cogroup function solving every fit of one hash bucket of fits."""

    def update(stats: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        if state.empty:
            return pd.DataFrame({c: [] for c in columns})
        groups = stats.groupby(keys, sort=False).indices if not stats.empty else {}
        si = stats["i"].to_numpy() if not stats.empty else np.zeros(0, int)
        sj = stats["j"].to_numpy() if not stats.empty else np.zeros(0, int)
        sv = stats["v"].to_numpy() if not stats.empty else np.zeros(0)
        rows = []
        for st in state.to_dict("records"):
            key = tuple(st[k] for k in keys)
            sel = groups.get(key if len(keys) > 1 else key[0])
            if sel is None:
                continue
            rows.append(_solve_one(kind, tol, st, si[sel], sj[sel], sv[sel]))
        return pd.DataFrame(rows, columns=columns) if rows else pd.DataFrame({c: [] for c in columns})

    return update


SOLVE_BUCKETS = 64

def _state_schema(keys_schema: T.StructType) -> T.StructType:
    c_field = [] if "c" in keys_schema.fieldNames() else [T.StructField("c", T.DoubleType())]
    return T.StructType(
        list(keys_schema.fields)
        + c_field
        + [
            T.StructField("w", T.ArrayType(T.DoubleType())),
            T.StructField("w_prev", T.ArrayType(T.DoubleType())),
            T.StructField("f_prev", T.DoubleType()),
            T.StructField("objective", T.DoubleType()),
            T.StructField("step", T.DoubleType()),
            T.StructField("halvings", T.IntegerType()),
            T.StructField("iterations", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )


FITTED = pa.schema([("c", pa.float64()), ("w", pa.list_(pa.float64())), ("objective", pa.float64()), ("iterations", pa.int32()), ("converged", pa.bool_())])


def fit_logistic(
    spark: SparkSession,
    data: DataFrame,
    keys: list[str],
    n_params: int,
    penalty: Penalty,
    c: Column | float = 1.0,
) -> DataFrame:
    """Fit every model of a compressed table (see ``compress``).

    ``c`` is the inverse penalty strength, a constant or a column of the fit
    keys.  Returns one row per fit: keys, ``c``, coefficients ``w`` (intercept
    first), ``objective``, ``iterations`` and ``converged``.
    """
    ws = workspace(spark, "logistic")
    data.write.mode("overwrite").parquet(f"{ws}/data")
    data = spark.read.parquet(f"{ws}/data")
    cval = (c if isinstance(c, Column) else F.lit(float(c))).cast("double")
    large = data.groupBy(*keys).count().where(F.col("count") > LOCAL_PATTERNS).select(*keys)
    large.write.mode("overwrite").parquet(f"{ws}/large")
    large = spark.read.parquet(f"{ws}/large")
    # Coefficients are counted before they are joined, so they are stored: each model is fitted once.
    if large.isEmpty():
        return stored(_fit_alone(data, keys, n_params, penalty, cval), "logistic-fits")
    large = bounded_broadcast(large)
    small = stored(_fit_alone(data.join(large, keys, "left_anti"), keys, n_params, penalty, cval), "logistic-fits")
    return small.unionByName(_fit_in_steps(spark, data.join(large, keys, "left_semi"), keys, n_params, penalty, cval))


def _fit_alone(data: DataFrame, keys: list[str], n_params: int, penalty: Penalty, c: Column) -> DataFrame:
    """``fit_logistic`` of fits that a task can hold."""

    def solve(rows: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(rows.column("idx")).to_numpy()
        at, values = (pc.list_flatten(rows.column(n)).to_numpy() if n in rows.column_names else None for n in ("idx", "val"))
        x = newton.Inputs(np.append(0, np.cumsum(sizes)), at, values)
        pos, neg = (rows.column(n).to_numpy().astype(float) for n in ("pos", "neg"))
        strength = rows.column("_c")[0].as_py()
        w, objective, steps, converged = newton.fit(x, pos, neg, penalty.kind, strength, penalty.loss, penalty.max_iter, penalty.tol)
        whole = np.zeros(n_params)
        whole[x.used] = w
        fitted = rows.select([k for k in keys if k != "c"]).slice(0, 1)
        found = {"c": strength, "w": whole, "objective": objective, "iterations": steps, "converged": converged}
        for name, value in found.items():
            fitted = fitted.append_column(name, pa.array([value], FITTED.field(name).type))
        return fitted

    names = [k for k in keys if k != "c"]
    schema = T.StructType([data.schema[k] for k in names] + [f for f in _state_schema(T.StructType()) if f.name in FITTED.names])
    # Fits take far more time than their few bytes suggest, so they are spread over all cores.
    tasks = 4 * data.sparkSession.sparkContext.defaultParallelism
    found = data.withColumn("_c", c).repartition(tasks, *keys).groupBy(*keys).applyInArrow(solve, schema)
    return found.select(*keys, *[n for n in FITTED.names if n not in keys])


def _fit_in_steps(spark: SparkSession, data: DataFrame, keys: list[str], n_params: int, penalty: Penalty, cval: Column) -> DataFrame:
    """``fit_logistic`` of fits too large for a task, advanced together."""
    ws = workspace(spark, "logistic-steps")
    has_val = "val" in data.columns
    # Patterns of one fit lie together, so that a batch holds few fits.
    data.sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{ws}/data")
    data = spark.read.parquet(f"{ws}/data")
    totals = data.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    n_fits = totals.count()
    # Warm start at the smoothed log-odds.  A fit whose rows are all one class
    # has no minimiser (its intercept diverges); it keeps this finite start,
    # zero coefficients and intercept log((P + 1/2) / (N + 1/2)), and is done.
    intercept = F.log((F.col("_P") + 0.5) / (F.col("_N") + 0.5))
    start = F.concat(F.array(intercept), F.array_repeat(F.lit(0.0), n_params - 1))
    one_class = ((F.col("_P") <= 0) | (F.col("_N") <= 0)) if penalty.loss == "logistic" else F.lit(False)
    c_col = [] if "c" in keys else [cval.alias("c")]
    state = totals.select(
        *keys,
        *c_col,
        start.alias("w"),
        start.alias("w_prev"),
        F.lit(float("inf")).alias("f_prev"),
        F.lit(None).cast("double").alias("objective"),
        F.lit(None).cast("double").alias("step"),
        F.lit(0).alias("halvings"),
        F.lit(0).alias("iterations"),
        one_class.alias("converged"),
    )
    keys_schema = T.StructType([f for f in data.schema.fields if f.name in keys])
    keys_schema = T.StructType([keys_schema[k] for k in keys])
    schema = _state_schema(keys_schema)
    update = _newton_update_factory(penalty.kind, penalty.tol, keys, schema.fieldNames())
    state.write.mode("overwrite").parquet(f"{ws}/iter=0")
    start_state = spark.read.parquet(f"{ws}/iter=0")
    finished = [start_state.where(F.col("converged"))]
    current = start_state.where(~F.col("converged"))
    for it in range(1, penalty.max_iter + 1):
        if current.limit(1).count() == 0:
            break
        stats = _stats(data, current, keys, has_val, penalty.loss, n_params, n_fits)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(SOLVE_BUCKETS)).alias("_bucket")
        nxt = (
            stats.withColumn("_bucket", bucket).groupBy("_bucket")
            .cogroup(current.withColumn("_bucket", bucket).groupBy("_bucket"))
            .applyInPandas(lambda a, b: update(a.drop(columns="_bucket"), b.drop(columns="_bucket")), schema)
        )
        nxt.write.mode("overwrite").parquet(f"{ws}/iter={it}")
        nxt = spark.read.parquet(f"{ws}/iter={it}")
        finished.append(nxt.where(F.col("converged")))
        current = nxt.where(~F.col("converged"))
    result = current
    for part in finished:
        result = result.unionByName(part)
    return result.select(*keys, *[n for n in FITTED.names if n not in keys])


def with_feature_names(coefs: DataFrame, keys: list[str], names: list[str], value: str = "coef") -> DataFrame:
    """Long table of (keys, feature, value), '(intercept)' first."""
    labels = F.array(*[F.lit(x) for x in ["(intercept)", *names]])
    z = F.arrays_zip(labels.alias("feature"), F.col("w").alias("v"))
    return coefs.select(*keys, F.explode(z).alias("_z")).select(
        *keys, F.col("_z.feature").alias("feature"), F.col("_z.v").alias(value)
    )


def objective_at(data: DataFrame, coefs: DataFrame, keys: list[str], kind: str, loss_kind: str = "logistic") -> DataFrame:
    """The objective (loss plus penalty) of every fit at its coefficients
    ``w``, from a compressed table: one aggregation over all fits."""
    joined = data.join(F.broadcast(coefs.select(*keys, "c", "w")), keys)
    val = F.col("val") if "val" in data.columns else None
    joined = joined.withColumn("m", margin(F.col("w"), F.col("idx"), val))
    _, _, loss = _loss_terms(loss_kind)
    losses = joined.groupBy(*keys).agg(F.sum(loss).alias("_loss"))
    rest = F.slice(F.col("w"), 2, F.greatest(F.size("w") - 1, F.lit(0)))
    lam = F.when(F.col("c").isNull() | F.isnan("c") | (F.col("c") == float("inf")), F.lit(0.0)).otherwise(1.0 / F.col("c"))
    if kind == "l2":
        pen = 0.5 * lam * F.aggregate(rest, F.lit(0.0), lambda a, x: a + x * x)
    elif kind == "l1":
        pen = lam * F.aggregate(rest, F.lit(0.0), lambda a, x: a + F.abs(x))
    else:
        pen = F.lit(0.0)
    return coefs.join(losses, keys, "left").select(*keys, (F.coalesce(F.col("_loss"), F.lit(0.0)) + pen).alias("objective"))
