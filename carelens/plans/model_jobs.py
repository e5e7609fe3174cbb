"""Per-stratum model fits on the binary design, all strata at once.

Design rows are written once to the checkpoint folder, then every fit of a
job (strata x folds x penalty values) advances together in the grouped
Newton solver of ``carelens.operators.linear``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators import features as FE
from carelens.operators import linear as L
from carelens.operators import metrics as M
from carelens.operators import newton
from carelens.operators import patterns as P
from carelens.operators import splits as S
from carelens.operators import trees as TR
from carelens.operators import wide as W
from carelens.operators.joins import bounded_broadcast
from carelens.plans.cohort_jobs import cohort_frame
from carelens.plans.feature_jobs import feature_frame
from carelens.sources.tables import Tables

GRID_C = [10.0, 1.0, 0.1, 0.01]
# Coefficient rows up to this many are broadcast to the rows they score.
MAX_SCORING_FITS = 100_000


def design_with_folds(spark: SparkSession, data_dir: str, scheme: str, cohort: DataFrame | None = None) -> tuple[DataFrame, FE.FeatureSpace]:
    """Design rows of mapped strata, training rows with their fold (test rows
    get a null fold), built and written once.  ``cohort`` is the stored cohort, if it is at hand."""
    t = Tables(spark, data_dir)
    space = FE.feature_space(scheme, t.code_sets, t.code_map)
    d = FE.design(feature_frame(spark, data_dir, scheme, cohort), space).where(F.col("stratum").isNotNull())
    folds = S.stratified_folds(d, ["split", "stratum"], "label", "episode_id", inner=True)
    trains = F.col("split") == "train"
    return folds.withColumns({c: F.when(trains, F.col(c)) for c in ("fold", "inner_folds")}), space


def _coef_table(spark, rows, keys, n_params, kind, c=1.0):
    data = L.compress(rows, keys)
    return L.fit_logistic(spark, data, keys, n_params, L.Penalty(kind), c=c)


def with_probability(rows: DataFrame, coefs: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Probability of death of each row under the fit named by its keys; a left join keeps rows
    without a fit, with none."""
    params = F.concat(F.array(F.lit(0)), F.transform(F.col("active_idx"), lambda i: i + 1))
    joined = rows.join(bounded_broadcast(coefs.select(*keys, "w"), MAX_SCORING_FITS), keys, how)
    m = L.margin(F.col("w"), params)
    return joined.withColumn("margin", m).withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).drop("w")


def fit_ridge_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) per stratum on the Charlson design."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    coefs = _coef_table(spark, design.where(F.col("split") == "train"), ["stratum"], len(space.names) + 1, "l2")
    return L.with_feature_names(coefs, ["stratum"], space.names)


def fit_lasso_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic regression (C = 1) per stratum, with its objective."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    train = design.where(F.col("split") == "train")
    coefs = _coef_table(spark, train, ["stratum"], len(space.names) + 1, "l1")
    objective = L.objective_at(L.compress(train, ["stratum"]), coefs, ["stratum"], "l1")
    long = L.with_feature_names(coefs.select("stratum", "w"), ["stratum"], space.names)
    return long.join(objective, "stratum")


def polynomial_term_names(names: list[str]) -> list[str]:
    out = []
    for a, f in enumerate(names):
        out += [f, f"{f}^2"] + [f"{f} {g}" for g in names[a + 1 :]]
    return out


def fit_polynomial_ridge_by_stratum(spark: SparkSession, data_dir: str, c: float = 10.0, scheme: str = "charlson") -> DataFrame:
    """L2 logistic regression (C = 10) per stratum on degree-two terms, of any diagnosis encoding."""
    t = Tables(spark, data_dir)
    space = FE.feature_space(scheme, t.code_sets, t.code_map)
    train = FE.design(feature_frame(spark, data_dir, scheme), space).where("stratum is not null and split = 'train'")
    dead = F.col("label") == 1
    counts = train.groupBy("stratum", "active_idx").agg(F.count_if(dead).alias("pos"), F.count_if(~dead).alias("neg"))
    fits = W.fit_wide(counts, ["stratum"], W.degree_two_terms(len(space.names)), c)
    names = spark.createDataFrame(list(enumerate(["(intercept)", *polynomial_term_names(space.names)])), "input long, term string")
    weights = fits.select("stratum", F.explode(F.arrays_zip(F.col("inputs").alias("input"), F.col("w").alias("coef"))).alias("term"))
    return weights.select("stratum", "term.*").join(bounded_broadcast(names), "input").select("stratum", "term", "coef")


def fit_patterns(spark: SparkSession, train: DataFrame, keys: list[str], n_params: int, penalty: L.Penalty, c=1.0) -> DataFrame:
    """Fit a linear model for each of ``keys`` to counted patterns."""
    data = L.compress(train, keys, pos_weight=F.col("pos").cast("double"), neg_weight=F.col("neg").cast("double"))
    return L.fit_logistic(spark, data, keys, n_params, penalty, c=c)


def _each_c(rows: DataFrame) -> DataFrame:
    return rows.withColumn("c", F.explode(F.array(*[F.lit(x) for x in GRID_C])))


FOLD_METRICS = ["average_precision", "roc_auc", "macro_precision", "macro_recall"]


def fold_scores(pred: DataFrame, counts: DataFrame) -> DataFrame:
    """Train and test metrics of each stratum and fold with rows, from counted predictions; null
    where no row was left to fit."""
    by = ["stratum", "fold", "part"]
    scores = M.ranking_scores(pred, by, rows="rows").join(M.macro_scores(pred, by, rows="rows"), by)
    wide = scores.groupBy("stratum", "fold").pivot("part", ["train", "test"]).agg(*[F.first(m).alias(m) for m in FOLD_METRICS])
    folds = counts.where("split = 'train'").select("stratum", "fold").distinct()
    return folds.join(wide, ["stratum", "fold"], "left").select(
        "stratum", "fold", *[f"{part}_{m}" for m in FOLD_METRICS for part in ("train", "test")]
    )


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test scores of each of the five fold fits per stratum."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    counts = P.stored(P.count_patterns(design), "pattern-counts")
    train = counts.where("split = 'train'")
    coefs = fit_patterns(spark, P.fold_fits(train, ["stratum"]), ["stratum", "k"], len(space.names) + 1, L.Penalty("l2"))
    every = train.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(S.N_FOLDS - 1))))
    part = F.when(F.col("fold") == F.col("k"), "test").otherwise("train")
    pred = with_probability(every, coefs, ["stratum", "k"]).select(
        "stratum", F.col("k").alias("fold"), part.alias("part"), "probability", "pos", "neg"
    )
    return fold_scores(P.labelled(pred), counts)


def cross_validate_calibrated_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test scores of each fold of the calibrated ridge model: for every fold an
    ensemble is fitted on the other folds alone."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    counts = P.stored(P.count_patterns(design), "pattern-counts")
    found = P.calibrated_ensembles(spark, counts, linear_scores(spark, len(space.names) + 1), sigmoids(spark))
    return fold_scores(P.fold_predictions(counts, found), counts)


def mean_fold_coefficients(spark: SparkSession, counts: DataFrame, names: list[str], penalties: dict[str, str]) -> DataFrame:
    """Mean coefficients of the five fits that each leave out one fold, per stratum and feature.

    ``penalties`` gives the penalty behind each column to return. A fit to no rows at all counts
    with zeros, like one to as many deaths as survivors without any feature.
    """
    keys = ["stratum", "k"]
    fits = P.stored(P.fold_fits(counts.where("split = 'train'"), ["stratum"]), "fold-fits")
    long = [
        L.with_feature_names(fit_patterns(spark, fits, keys, len(names) + 1, L.Penalty(kind)), keys, names).withColumn("column", F.lit(column))
        for column, kind in penalties.items()
    ]
    means = reduce(DataFrame.unionByName, long).groupBy("stratum", "feature")
    return means.agg(*[(F.sum(F.when(F.col("column") == c, F.col("coef"))) / S.N_FOLDS).alias(c) for c in penalties])


def calibrated_ensemble_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coefficients of the five fold ridge fits inside each stratum's ensemble."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    return mean_fold_coefficients(spark, P.count_patterns(design), space.names, {"mean_coef": "l2"})


def experiment_coefficients(spark: SparkSession, data_dir: str, schemes: tuple[str, ...] = tuple(FE.SCHEMES)) -> DataFrame:
    """Mean coefficients behind the ridge and lasso experiments of each diagnosis encoding: which
    diagnoses drive the risk in each stratum."""
    found, cohort = [], P.stored(cohort_frame(spark, data_dir), "cohort-rows")
    for scheme in schemes:
        design, space = design_with_folds(spark, data_dir, scheme, cohort)
        means = mean_fold_coefficients(spark, P.count_patterns(design), space.names, {"ridge_coef": "l2", "lasso_coef": "l1"})
        found.append(means.select(F.lit(scheme).alias("scheme"), "*"))
    return reduce(DataFrame.unionByName, found)


def _grid_search(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    design, space = design_with_folds(spark, data_dir, "charlson")
    counts = P.stored(P.count_patterns(design).where("split = 'train'"), "pattern-counts")
    keys = ["stratum", "k", "c"]
    fits = _each_c(P.fold_fits(counts, ["stratum"]))
    coefs = fit_patterns(spark, fits, keys, len(space.names) + 1, L.Penalty(kind), c=F.col("c"))
    pred = with_probability(_each_c(counts.withColumn("k", F.col("fold"))), coefs, keys)
    pred = P.labelled(pred.select(*keys, "probability", "pos", "neg"))
    ap = M.ranking_scores(pred, keys, rows="rows").select(*keys, "average_precision")
    grid = (
        _each_c(counts.select("stratum").distinct())
    )
    per_c = ap.groupBy("stratum", "c").agg(
        F.count("average_precision").alias("_folds"), F.avg("average_precision").alias("_mean")
    )
    full = grid.join(per_c, ["stratum", "c"], "left").select(
        "stratum", "c", F.when(F.col("_folds") == S.N_FOLDS, F.col("_mean")).alias("mean_average_precision")
    )
    w = Window.partitionBy("stratum").orderBy(F.col("mean_average_precision").desc_nulls_last())
    ranked = full.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


def grid_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean average precision of C in {10, 1, 0.1, 0.01}, L2 penalty."""
    return _grid_search(spark, data_dir, "l2")


def grid_search_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean average precision of C in {10, 1, 0.1, 0.01}, L1 penalty."""
    return _grid_search(spark, data_dir, "l1")


def fit_sigmoid(spark: SparkSession, held: DataFrame, by: list[str]) -> DataFrame:
    """Platt scaling per group of counted scores (``by``, score, pos, neg): a and b that minimise the
    cross-entropy between 1 / (1 + exp(a * s + b)) and the smoothed targets (P + 1) / (P + 2) for
    deaths and 1 / (N + 2) for survivors.  Where s hardly varies, a is 0 and ``varies`` false."""
    counts = held.groupBy(*by, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = counts.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), (F.max("score") - F.min("score") >= 1e-6).alias("varies")
    )
    totals = P.stored(totals, "sigmoid-totals")
    up, down = (F.col("P") + 1.0) / (F.col("P") + 2.0), 1.0 / (F.col("N") + 2.0)
    points = counts.join(bounded_broadcast(totals), by).select(
        *by, F.array(F.lit(0)).alias("active_idx"),
        F.array(F.when(F.col("varies"), F.col("score").cast("double")).otherwise(0.0)).alias("value"),
        (F.col("pos") * up + F.col("neg") * down).alias("dead"), (F.col("pos") * (1 - up) + F.col("neg") * (1 - down)).alias("alive"),
    )
    data = L.compress(points, by, values="value", pos_weight=F.col("dead"), neg_weight=F.col("alive"))
    fits = L.fit_logistic(spark, data, by, 2, L.Penalty("none"), c=float("inf"))
    slope = F.when(F.col("varies"), -F.col("w")[1]).otherwise(0.0)
    return fits.join(totals, by).select(*by, slope.alias("a"), (-F.col("w")[0]).alias("b"), "varies")


def sigmoids(spark: SparkSession):
    """``fit_sigmoid`` of one session, as calibrated ensembles call it."""
    return lambda held, keys: fit_sigmoid(spark, held, keys)


def platt_calibration_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid calibration of the stand-in score s = age_band per stratum."""
    from carelens.plans.metric_jobs import training_rows

    rows = training_rows(spark, data_dir).where(F.col("stratum").isNotNull()).select(
        "stratum", F.col("age_band").cast("double").alias("s"), F.col("died").alias("label")
    )
    fits = fit_sigmoid(spark, M.score_counts(rows, ["stratum"], "s"), ["stratum"])
    return fits.select("stratum", *[F.when(F.col("varies"), F.col(c)).alias(c) for c in ("a", "b")])


# Named boosted-tree configurations: (name, depth, learning rate, trees, column sample).
BOOSTED_CONFIGS = [
    ("XGBoost_default", 6, 0.3, 100, 1.0),
    ("XGBoost_1", 48, 0.3, 500, 1.0),
    ("XGboost_optimal22_1st", 10, 0.1, 100, 0.5),
    ("XGboost_optimal22_3rd", 4, 0.1, 100, 0.5),
    ("XGboost_dg39_deep10", 10, 0.3, 100, 1.0),
    ("XGboost_dg39_deep15", 15, 0.3, 100, 1.0),
    ("XGboost_dg39_deep20", 20, 0.3, 100, 1.0),
    ("XGboost_dg39_deep25", 25, 0.3, 100, 1.0),
    ("XGboost_dg39_deep30", 30, 0.3, 100, 1.0),
]

# Boosted grid: depth x learning rate x trees x column sample.
BOOSTED_GRID = [(d, r, n, c) for d in range(4, 11) for r in (0.1, 0.2, 0.3) for n in (100, 500, 1000) for c in (0.5, 1.0)]
POINT_FIELDS = "max_depth int, learning_rate double, n_trees int, colsample double"


def _point(max_depth, learning_rate, n_trees, colsample) -> TR.TreeParams:
    return TR.TreeParams(max_depth, learning_rate, n_trees, colsample)


def with_training_rate(pred: DataFrame, counts: DataFrame) -> DataFrame:
    """Fill missing probabilities by the training death rate of the stratum, or of all strata."""
    rates = counts.where("split = 'train'").groupBy("stratum").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    overall = rates.agg(F.sum("P") / (F.sum("P") + F.sum("N"))).first()[0]
    rates = bounded_broadcast(rates.select("stratum", (F.col("P") / (F.col("P") + F.col("N"))).alias("rate")))
    filled = F.coalesce("probability", "rate", F.lit(overall).cast("double"))
    return pred.join(rates, "stratum", "left").withColumn("probability", filled).drop("rate")


def holdout_patterns(counts: DataFrame, n_features: int, model) -> DataFrame:
    """Counted held-out patterns with ``point`` and ``probability`` for each row of the model's result."""
    train = counts.where("split = 'train'").groupBy("stratum", "active_idx").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    test = counts.where("split = 'test'").select("stratum", "active_idx", "pos", "neg")
    scored = TR.score_patterns(train, test.select("stratum", "active_idx"), ["stratum"], n_features, model)
    return test.join(scored, ["stratum", "active_idx"], "left").select(
        "stratum", "pos", "neg", F.posexplode_outer("scores").alias("point", "probability")
    )


def fit_boosted_trees_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees per stratum for each named configuration, scored on the
    held-out year: one row per (configuration, stratum)."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    counts = P.stored(P.count_patterns(design), "pattern-counts")
    pred = holdout_patterns(counts, len(space.names), TR.BoostedTrees(tuple(_point(*c[1:]) for c in BOOSTED_CONFIGS)))
    pred = pred.withColumn("probability", 1 / (1 + F.exp(-F.col("probability"))))
    # A stratum without training rows has no model; every configuration gives it the overall rate.
    every = F.array(*[F.lit(i) for i in range(len(BOOSTED_CONFIGS))])
    pred = pred.withColumn("point", F.explode(F.when(F.col("point").isNull(), every).otherwise(F.array("point"))))
    report = M.score_report(P.labelled(with_training_rate(pred, counts)), ["stratum", "point"], rows="rows")
    names = spark.createDataFrame([(i, *c) for i, c in enumerate(BOOSTED_CONFIGS)], f"point int, config string, {POINT_FIELDS}")
    return report.join(F.broadcast(names), "point").select(
        "config", "max_depth", "learning_rate", "n_trees", "colsample", "stratum", *M.SCORE_REPORT_COLUMNS
    )


def search_boosted(spark: SparkSession, data_dir: str, scheme: str, points: list[TR.TreeParams], fields: list[str]) -> DataFrame:
    """Five-fold mean average precision of boosted-tree parameter points per
    stratum, ranked; null when a fold lacks a death.  ``fields`` names the parameters to return."""
    design, space = design_with_folds(spark, data_dir, scheme)
    counts = P.stored(P.count_patterns(design).where("split = 'train'"), "pattern-counts")
    held = counts.withColumn("k", F.col("fold")).groupBy("stratum", "k", "active_idx").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    keys = ["stratum", "k"]
    scored = TR.score_patterns(
        P.fold_fits(counts, ["stratum"]), held.select(*keys, "active_idx"), keys, len(space.names), TR.BoostedTrees(tuple(points))
    )
    scored = P.stored(scored, "grid-scores")
    pred = held.join(scored, [*keys, "active_idx"]).select(*keys, "pos", "neg", F.posexplode("scores").alias("point", "margin"))
    pred = pred.withColumn("probability", 1 / (1 + F.exp(-F.col("margin")))).drop("margin")
    ap = M.ranking_scores(P.labelled(pred), [*keys, "point"], rows="rows").groupBy("stratum", "point").agg(
        F.count("average_precision").alias("_folds"), F.avg("average_precision").alias("_mean")
    )
    names = spark.createDataFrame([(i, *(getattr(p, f) for f in fields)) for i, p in enumerate(points)], ["point", *fields])
    every = counts.select("stratum").distinct().withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(len(points) - 1))))
    full = every.join(ap, ["stratum", "point"], "left").join(F.broadcast(names), "point").select(
        "stratum", "point", *fields, F.when(F.col("_folds") == S.N_FOLDS, F.col("_mean")).alias("mean_average_precision"),
    )
    w = Window.partitionBy("stratum").orderBy(F.col("mean_average_precision").desc_nulls_last())
    ranked = full.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


def grid_search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search depth, learning rate, tree count and column sample of boosted trees per stratum."""
    found = search_boosted(spark, data_dir, "charlson", [_point(*p) for p in BOOSTED_GRID], ["max_depth", "learning_rate", "n_trees", "colsample"])
    return found.withColumns({c: F.col(c).cast("int") for c in ("max_depth", "n_trees")})


# ---------------------------------------------------------------- models of calibrated ensembles
#
# Each function returns a ``patterns.Model``, or only its ``score(train, rows, keys)``: it fits a model for
# each of ``keys`` to counted patterns and adds ``score`` to the patterns in ``rows``.


def linear_scores(spark: SparkSession, n_params: int, kind: str = "l2", c: float = 1.0):
    """Log-odds of penalised logistic regression."""

    def score(train: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        coefs = fit_patterns(spark, train, keys, n_params, L.Penalty(kind), c)
        return with_probability(rows, coefs, keys).withColumnRenamed("margin", "score")

    def alone(sizes, features, pos, neg):
        x = newton.Inputs.of_features(sizes, features)
        return [x.margins(newton.fit(x, up, down, kind, c)[0]) for up, down in zip(pos, neg)]

    return P.Model(score, alone)


def wide_scores(n_features: int, c: float = 1.0, degree: int = 1):
    """Log-odds of ridge regression on the features, or on their degree-two terms."""
    terms = W.degree_two_terms(n_features) if degree == 2 else W.linear_terms

    def score(train: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        return W.wide_margins(rows, P.stored(W.fit_wide(train, keys, terms, c), "wide-fits"), keys, terms)

    return score


def hinge_scores(spark: SparkSession, n_params: int, c: float = 1.0):
    """Margins of a class-balanced linear support vector machine (squared hinge)."""

    def score(train: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        sums = train.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        half = (F.col("P") + F.col("N")) / 2
        weighted = train.join(bounded_broadcast(sums), keys).select(
            *keys, "active_idx", *[(F.col(n) * half / F.greatest(F.col(t), F.lit(1))).alias(n) for n, t in (("pos", "P"), ("neg", "N"))]
        )
        coefs = fit_patterns(spark, weighted, keys, n_params, L.Penalty("l2", loss="squared_hinge"), c)
        return with_probability(rows, coefs, keys).withColumnRenamed("margin", "score")

    def alone(sizes, features, pos, neg):
        x = newton.Inputs.of_features(sizes, features)
        halves = [(up.sum() + down.sum()) / 2 for up, down in zip(pos, neg)]
        weighted = [(up * half / max(up.sum(), 1), down * half / max(down.sum(), 1)) for up, down, half in zip(pos, neg, halves)]
        return [x.margins(newton.fit(x, *weights, "l2", c, "squared_hinge")[0]) for weights in weighted]

    return P.Model(score, alone)


def tree_scores(n_features: int, model):
    """First result of a tree model (see ``carelens.operators.trees``)."""

    def score(train: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        return TR.score_patterns(train, rows, keys, n_features, model).withColumn("score", F.col("scores")[0])

    def alone(sizes, features, pos, neg):
        return model.each(TR.dense(sizes, features, n_features), pos, neg)

    return P.Model(score, alone, TR.LOCAL_PATTERNS)


def boosted_scores(n_features: int, params: TR.TreeParams = TR.TreeParams()):
    return tree_scores(n_features, TR.BoostedTrees((params,)))


def holdout_predictions(design: DataFrame, counts: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Calibrated probability and prediction of every held-out row."""
    whole = probabilities.where(F.col("outer") == P.WHOLE).drop("outer")
    pred = design.where("split = 'test'").join(whole, ["stratum", "active_idx"], "left")
    return with_training_rate(pred, counts).select(
        "stratum", "episode_id", "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )


def fit_class_weighted_svm_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced linear SVM per stratum on the Charlson design; its
    margins are calibrated by a sigmoid over five folds, and the held-out
    year gets the averaged calibrated probability of death."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    counts = P.stored(P.count_patterns(design), "pattern-counts")
    score = hinge_scores(spark, len(space.names) + 1)
    found = P.calibrated_ensembles(spark, counts, score, sigmoids(spark), cross_validate=False)
    return holdout_predictions(design, counts, found)


def fit_decision_tree_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced gini tree without depth limit per stratum, scored on
    the held-out year (the logged score row per stratum)."""
    design, space = design_with_folds(spark, data_dir, "charlson")
    counts = P.stored(P.count_patterns(design), "pattern-counts")
    pred = with_training_rate(holdout_patterns(counts, len(space.names), TR.BalancedTree()), counts)
    return M.score_report(P.labelled(pred), ["stratum"], rows="rows")


def provider_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with provider, discharge date, label and the probability of death under a
    per-stratum ridge model (Charlson design, C = 1) fitted on the training years."""
    t = Tables(spark, data_dir)
    space = FE.feature_space("charlson", t.code_sets, t.code_map)
    extra = ("provider", "discharge_date")
    feats = FE.with_conditions(cohort_frame(spark, data_dir), t.code_sets, "charlson", extra=extra)
    d = P.stored(FE.design(feats, space, extra=extra).where(F.col("stratum").isNotNull()), "design_provider")
    coefs = _coef_table(spark, d.where(F.col("split") == "train"), ["stratum"], len(space.names) + 1, "l2")
    return with_probability(d.where(F.col("split") == "test"), coefs, ["stratum"]).select(*extra, "label", "probability")


def provider_observed_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected 30-day deaths per provider in the held-out year.

    Expected deaths are the summed probabilities of ``provider_risks``.  ``ratio`` is
    observed / expected; ``z`` is (observed - expected) / sqrt(sum p(1-p)).
    """
    out = provider_risks(spark, data_dir).groupBy("provider").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("label").cast("bigint").alias("observed"),
        F.sum("probability").alias("expected"),
        F.sum(F.col("probability") * (1 - F.col("probability"))).alias("_var"),
    )
    return out.select(
        "provider", "episodes", "observed", "expected",
        F.when(F.col("expected") > 0, F.col("observed") / F.col("expected")).alias("ratio"),
        F.when(F.col("_var") > 0, (F.col("observed") - F.col("expected")) / F.sqrt("_var")).alias("z"),
    )
