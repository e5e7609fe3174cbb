"""Design rows as counted patterns, and the calibrated ensembles fitted on them.

Binary inputs repeat, so design rows are counted once for each stratum, fold and pattern of
active features before any fold copies them.  Every later step (fits, sigmoids, scores) works on
these counts.  A calibrated ensemble has one member for each fold: a model fitted on the other
folds, and a sigmoid fitted on the fold itself that turns its score into a probability.  An
ensemble of up to ``LOCAL_PATTERNS`` patterns is made by one task: its members share the patterns and
weigh them differently, so no fit needs a copy of its own.  Members of larger strata, and of the
ensembles that cross-validation refits without one fold, are fitted together by Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import newton
from carelens.operators.joins import bounded_broadcast
from carelens.operators.splits import N_FOLDS
from carelens.session import stored
from carelens.session import workspace as workspace

# Ensemble number of the model fitted on all folds; others carry the fold they leave out.
WHOLE = -1
# Ensembles of strata with up to this many patterns are made by one task each.
LOCAL_PATTERNS = 2_500_000


@dataclass(frozen=True)
class Model:
    """A kind of model in the two ways that fits need.

    ``spread(train, rows, keys)`` fits a model for each of ``keys`` by Spark jobs and adds ``score`` to
    ``rows``.  ``alone(sizes, features, pos, neg)`` fits one without each fold in memory, to the weights
    ``pos`` and ``neg`` (folds x patterns), and returns its scores of all patterns; each pattern has
    its number of active features in ``sizes``, and these one after the other in ``features``.
    """

    spread: Callable
    alone: Callable
    most_patterns: int = LOCAL_PATTERNS

    def __call__(self, train: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        return self.spread(train, rows, keys)


def count_patterns(design: DataFrame) -> DataFrame:
    """Deaths (``pos``) and survivors (``neg``) for each stratum, split, fold and pattern."""
    dead = F.col("label") == 1
    return design.groupBy("stratum", "split", "fold", "inner_folds", "active_idx").agg(
        F.count_if(dead).alias("pos"), F.count_if(~dead).alias("neg")
    )


def fold_fits(members: DataFrame, keys: list[str], fold: str = "fold") -> DataFrame:
    """Training patterns of every fold's fit ``k``: those of the other folds."""
    others = F.filter(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), lambda k: k != F.col(fold))
    return members.select(*keys, F.explode(others).alias("k"), "active_idx", "pos", "neg").groupBy(
        *keys, "k", "active_idx"
    ).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).where("pos + neg > 0")


def calibrated_ensembles(spark: SparkSession, counts: DataFrame, score: Model | Callable, fit_sigmoid: Callable,
                         cross_validate: bool = True) -> DataFrame:
    """Calibrated probability of every pattern of a stratum: stratum, outer, active_idx, probability.

    ``outer`` is ``WHOLE`` for the ensemble of all training rows.  With ``cross_validate`` there is
    one more ensemble for each fold, fitted without that fold on inner folds of the other rows.
    ``score`` may be the ``spread`` of a model alone.  ``fit_sigmoid(held, keys)`` returns the keys with
    ``a`` and ``b``, for strata too large for a task.
    """
    if not isinstance(score, Model):
        return _spread_ensembles(counts, score, fit_sigmoid, cross_validate)
    sizes = counts.groupBy("stratum").agg(F.count(F.lit(1)).alias("patterns"))
    large = stored(sizes.where(F.col("patterns") > min(score.most_patterns, LOCAL_PATTERNS)).select("stratum"), "large-strata")
    if large.isEmpty():
        return stored(_ensembles_alone(counts, score.alone, cross_validate), "ensemble-probabilities")
    large = bounded_broadcast(large)
    small = stored(_ensembles_alone(counts.join(large, "stratum", "left_anti"), score.alone, cross_validate), "ensemble-probabilities")
    return small.unionByName(_spread_ensembles(counts.join(large, "stratum", "left_semi"), score, fit_sigmoid, cross_validate))


def _ensembles_alone(counts: DataFrame, scores_alone: Callable, cross_validate: bool) -> DataFrame:
    """``calibrated_ensembles`` of strata that a task can hold, a task for each ensemble."""

    def ensemble(rows: pa.Table) -> pa.Table:
        # In one order, so that sums are rounded alike in every run.
        rows = rows.take(np.argsort(rows.column("place").to_numpy(), kind="stable"))
        active, members = rows.column("active_idx").combine_chunks(), rows.column("members").combine_chunks()
        of = np.repeat(np.arange(len(rows)), pc.list_value_length(members).to_numpy())
        k, pos, neg = (pc.struct_field(members.flatten(), c).to_numpy() for c in ("k", "pos", "neg"))
        held = np.zeros((2, N_FOLDS, len(rows)))
        np.add.at(held[0], (k, of), pos)
        np.add.at(held[1], (k, of), neg)
        rest = held.sum(axis=1, keepdims=True) - held
        fitted = [i for i in range(N_FOLDS) if held[:, i].any() and rest[:, i].any()]
        if not fitted:
            return _with_probability(rows.slice(0, 0), np.zeros(0))
        sizes, features = pc.list_value_length(active).to_numpy().astype(np.int64), active.flatten().to_numpy().astype(np.int64)
        total = np.zeros(len(rows))
        every = scores_alone(sizes, features, *rest)
        for i in fitted:
            scores = every[i]
            own = held[:, i].any(axis=0)
            a, b = newton.sigmoid(scores[own], *held[:, i, own])
            total += 1 / (1 + np.exp(np.clip(a * scores + b, -700, 700)))
        return _with_probability(rows, total / len(fitted))

    outer = range(WHOLE, N_FOLDS if cross_validate else 0)
    parts = F.collect_list(F.when(F.col("split") == "train", F.struct("fold", "inner_folds", "pos", "neg")))
    patterns = counts.groupBy("stratum", "active_idx").agg(parts.alias("parts")).withColumn("place", F.xxhash64("active_idx"))
    # Held-out patterns matter to the whole ensemble alone.
    rows = patterns.withColumn("outer", F.explode(F.when(F.size("parts") > 0, F.lit([*outer])).otherwise(F.array(F.lit(WHOLE)))))

    def member(part):
        k = F.when(F.col("outer") == WHOLE, part["fold"]).otherwise(F.get(part["inner_folds"], F.col("outer")))
        return F.struct(k.alias("k"), part["pos"].alias("pos"), part["neg"].alias("neg"))

    members = F.filter(F.transform("parts", member), lambda m: m["k"].isNotNull())
    keys = ["stratum", "outer"]
    # Fits take far more time than their bytes suggest, so they are spread over all cores.
    tasks = 8 * counts.sparkSession.sparkContext.defaultParallelism
    dealt = rows.select(*keys, "active_idx", "place", members.alias("members")).repartition(tasks, *keys)
    return dealt.groupBy(*keys).applyInArrow(ensemble, "stratum int, outer int, active_idx array<int>, probability double")


def _with_probability(rows: pa.Table, probability: np.ndarray) -> pa.Table:
    return rows.select(["stratum", "outer", "active_idx"]).append_column("probability", pa.array(probability))


def _spread_ensembles(counts: DataFrame, score: Callable, fit_sigmoid: Callable, cross_validate: bool) -> DataFrame:
    """``calibrated_ensembles`` by Spark jobs that advance all members together."""
    folds = range(N_FOLDS)
    outer = [F.struct(F.lit(WHOLE).alias("outer"), F.col("fold").alias("inner"))]
    if cross_validate:
        outer += [F.struct(F.lit(o).alias("outer"), F.get("inner_folds", F.lit(o)).alias("inner")) for o in folds]
    keys = ["stratum", "outer", "k"]
    members = counts.where("split = 'train'").select(
        "stratum", F.explode(F.array(*outer)).alias("in"), "active_idx", "pos", "neg"
    ).where("in.inner is not null").groupBy("stratum", "in.outer", F.col("in.inner").alias("k"), "active_idx").agg(
        *[F.sum(c).alias(c) for c in ("pos", "neg")]
    )
    members = stored(members, "ensemble-members")
    fits = stored(fold_fits(members.withColumnRenamed("k", "fold"), ["stratum", "outer"]), "ensemble-fits")
    fitted = members.select(*keys).distinct().join(fits.select(*keys).distinct(), keys, "left_semi")
    # Held-out patterns matter to the whole ensemble alone.
    patterns = counts.groupBy("stratum", "active_idx").agg(F.max(F.col("split") == "train").alias("trains"))
    rows = patterns.join(bounded_broadcast(stored(fitted, "ensemble-keys")), "stratum").where(
        F.col("trains") | (F.col("outer") == WHOLE)
    )
    scored = stored(score(fits, rows.select(*keys, "active_idx"), keys).select(*keys, "active_idx", "score"), "ensemble-scores")
    held = members.join(scored, [*keys, "active_idx"]).select(*keys, "score", "pos", "neg")
    sigmoids = fit_sigmoid(held, keys).select(*keys, "a", "b")
    p = 1 / (1 + F.exp(F.col("a") * F.col("score") + F.col("b")))
    return stored(
        scored.join(bounded_broadcast(sigmoids), keys).groupBy("stratum", "outer", "active_idx").agg(F.avg(p).alias("probability")),
        "ensemble-probabilities",
    )


def plain_models(counts: DataFrame, score: Callable, logit: bool = True) -> DataFrame:
    """Like ``calibrated_ensembles``, of one model each without calibration.

    Scores are log-odds, or probabilities if not ``logit``.
    """
    outer = F.filter(F.sequence(F.lit(WHOLE), F.lit(N_FOLDS - 1)), lambda o: o != F.col("fold"))
    keys = ["stratum", "outer"]
    fits = counts.where("split = 'train'").select("stratum", F.explode(outer).alias("outer"), "active_idx", "pos", "neg")
    fits = stored(fits.groupBy(*keys, "active_idx").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")), "plain-fits")
    patterns = counts.groupBy("stratum", "active_idx").agg(F.max(F.col("split") == "train").alias("trains"))
    rows = patterns.join(bounded_broadcast(stored(fits.select(*keys).distinct(), "plain-keys")), "stratum").where(F.col("trains") | (F.col("outer") == WHOLE))
    scored = score(fits, rows.select(*keys, "active_idx"), keys)
    probability = 1 / (1 + F.exp(-F.col("score"))) if logit else F.col("score")
    return stored(scored.select(*keys, "active_idx", probability.alias("probability")), "plain-probabilities")


def labelled(counts: DataFrame) -> DataFrame:
    """Counted patterns as one row for each label, with its number of ``rows``."""
    classes = F.array(
        F.struct(F.lit(1).alias("label"), F.col("pos").alias("rows")),
        F.struct(F.lit(0).alias("label"), F.col("neg").alias("rows")),
    )
    return counts.withColumn("class", F.explode(classes)).where("class.rows > 0").select(
        *[c for c in counts.columns if c not in ("pos", "neg")], "class.label", "class.rows"
    )


def fold_predictions(counts: DataFrame, probabilities: DataFrame) -> DataFrame:
    """What each fold's ensemble says of the rows it learnt from (``part`` train) and of the fold
    it never saw (test): stratum, fold, part, label, rows, probability."""
    train = counts.where("split = 'train'").select("stratum", F.col("fold").alias("own"), "active_idx", "pos", "neg")
    seen = train.join(probabilities.where(F.col("outer") != WHOLE), ["stratum", "active_idx"])
    part = F.when(F.col("own") == F.col("outer"), "test").otherwise("train")
    # Scores this close are equal but for rounding in the fits.
    return labelled(seen.select(
        "stratum", F.col("outer").alias("fold"), part.alias("part"), F.round("probability", 9).alias("probability"), "pos", "neg"
    ))
