"""Grouped classification metrics over a predictions table.

Every function takes a DataFrame with group columns ``by``, a score column
and a 0/1 label column, and scores every group in one query, so all models,
strata and folds are evaluated together.

Ranking metrics (precision-recall curve, average precision, ROC AUC) need
cumulative counts in descending score order.  Sorting a whole group in one
task does not survive a stratum holding a third of all rows, so cumulative
counts are computed in two levels: scores are first aggregated to distinct
values, then assigned to one of ``SCORE_BUCKETS`` monotone buckets; a small
window over bucket totals gives each bucket's offset, and a window inside
each (group, bucket) adds the running count.  The result is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.bands import round3, safe_ratio

SCORE_BUCKETS = 4096
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
THRESHOLD = 0.5


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null keys match each other (null strata are groups)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]) if keys else F.lit(True)
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def count_where(condition: Column, rows: str | None) -> Column:
    """Number of rows that meet ``condition``; ``rows`` names a column of repeats, if any."""
    if rows is None:
        return F.count_if(condition)
    return F.sum(F.when(condition, F.col(rows)).otherwise(0)).cast("bigint")


def score_counts(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label",
                 rows: str | None = None) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return pred.groupBy(*by, F.col(score).alias("score")).agg(
        count_where(F.col(label) == 1, rows).alias("pos"),
        count_where(F.col(label) != 1, rows).alias("neg"),
    )


def cumulative_counts(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label",
                      rows: str | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg, tp and fp at threshold ``score``
    (rows scoring at least it), and the group totals P and N."""
    counts = score_counts(pred, by, score, label, rows)
    bucket = F.least(F.greatest(F.floor(F.col("score") * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS - 1)).cast("int")
    counts = counts.withColumn("_bucket", bucket)
    totals = counts.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    group = Window.partitionBy(*by)
    before = group.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_fp0"),
        F.sum("_bpos").over(group).alias("P"),
        F.sum("_bneg").over(group).alias("N"),
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn("_tp1", F.sum("pos").over(inside)).withColumn("_fp1", F.sum("neg").over(inside))
    joined = null_safe_join(counts, totals, [*by, "_bucket"])
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("_tp0") + F.col("_tp1")).cast("bigint").alias("tp"),
        (F.col("_fp0") + F.col("_fp1")).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
    )


def precision_recall_curve(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score, plus the end point
    (null threshold, recall 0, precision 1) of each group."""
    cum = cumulative_counts(pred, by, score, label)
    points = cum.select(
        *by,
        F.col("score").cast("double").alias("threshold"),
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )
    ends = pred.select(*by).distinct().select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def ranking_scores(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label",
                   rows: str | None = None) -> DataFrame:
    """Rows, P, N, average precision and ROC AUC per group.

    Average precision is the sum over distinct thresholds of the recall step
    times precision, with no interpolation; null without positives.  ROC AUC
    counts tied pairs one half; null when a class is absent.
    """
    cum = cumulative_counts(pred, by, score, label, rows)
    agg = cum.groupBy(*by).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
    )
    return agg.select(
        *by,
        (F.col("P") + F.col("N")).alias("rows"),
        "P",
        "N",
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def confusion(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label", threshold: float = THRESHOLD,
              rows: str | None = None) -> DataFrame:
    """TP, FP, FN, TN of the prediction ``score > threshold`` (a score equal
    to the threshold predicts 0)."""
    predicted = F.col(score) > F.lit(threshold)
    dead = F.col(label) == 1
    return pred.groupBy(*by).agg(
        count_where(predicted & dead, rows).alias("TP"),
        count_where(predicted & ~dead, rows).alias("FP"),
        count_where(~predicted & dead, rows).alias("FN"),
        count_where(~predicted & ~dead, rows).alias("TN"),
    )


def _f_score(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def class_score_columns() -> list[Column]:
    """Precision, recall, F1 and support of both classes from TP/FP/FN/TN;
    a zero denominator gives 0."""
    return [c.alias(name) for name, c in _named_class_scores().items()] + [
        (F.col("TN") + F.col("FP")).cast("bigint").alias("support_live"),
        (F.col("TP") + F.col("FN")).cast("bigint").alias("support_dead"),
    ]


def class_scores(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label",
                 rows: str | None = None) -> DataFrame:
    return confusion(pred, by, score, label, rows=rows).select(*by, *class_score_columns())


def macro_scores(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label",
                 rows: str | None = None) -> DataFrame:
    cs = class_scores(pred, by, score, label, rows)
    return cs.select(
        *by,
        ((F.col("precision_live") + F.col("precision_dead")) / 2).alias("macro_precision"),
        ((F.col("recall_live") + F.col("recall_dead")) / 2).alias("macro_recall"),
    )


SCORE_REPORT_COLUMNS = [
    "status",
    "pr_auc_score",
    "roc_auc_score",
    "f_score_live",
    "f_score_dead",
    "precision_live",
    "precision_dead",
    "recall_live",
    "recall_dead",
    "support_live",
    "support_dead",
]


def score_report(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label",
                 rows: str | None = None) -> DataFrame:
    """The logged holdout row per group: status, both AUCs and class scores,
    doubles rounded to three places (halves to even)."""
    ranks = ranking_scores(pred, by, score, label, rows)
    cs = confusion(pred, by, score, label, rows=rows)
    joined = null_safe_join(ranks, cs, by)
    one_class = (F.col("P") == 0) | (F.col("N") == 0)
    return joined.select(
        *by,
        F.when(one_class, F.lit("one_class")).otherwise(F.lit("ok")).alias("status"),
        F.when(~one_class, round3(F.col("average_precision"))).alias("pr_auc_score"),
        F.when(~one_class, round3(F.col("roc_auc"))).alias("roc_auc_score"),
        *[round3(c).alias(name) for name, c in _named_class_scores().items()],
        (F.col("TN") + F.col("FP")).cast("bigint").alias("support_live"),
        (F.col("TP") + F.col("FN")).cast("bigint").alias("support_dead"),
    )


def _named_class_scores() -> dict[str, Column]:
    pd_ = safe_ratio(F.col("TP"), F.col("TP") + F.col("FP"))
    rd = safe_ratio(F.col("TP"), F.col("TP") + F.col("FN"))
    pl = safe_ratio(F.col("TN"), F.col("TN") + F.col("FN"))
    rl = safe_ratio(F.col("TN"), F.col("TN") + F.col("FP"))
    return {
        "f_score_live": _f_score(pl, rl),
        "f_score_dead": _f_score(pd_, rd),
        "precision_live": pl,
        "precision_dead": pd_,
        "recall_live": rl,
        "recall_dead": rd,
    }


def calibration_bin(p: Column) -> Column:
    """Number of the inner edges 0.1..0.9 strictly below ``p``: ten equal
    bins over [0, 1], a value on an edge going to the lower bin."""
    return reduce(lambda a, b: a + b, [F.when(p > F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in CALIBRATION_EDGES])


def calibration_curve(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label") -> DataFrame:
    """Observed death rate and mean prediction per non-empty bin."""
    return pred.groupBy(*by, calibration_bin(F.col(score)).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("fraction_of_positives"),
        F.avg(F.col(score).cast("double")).alias("mean_predicted_value"),
    )


def calibration_record(pred: DataFrame, by: list[str], score: str = "probability", label: str = "label") -> DataFrame:
    """One row per group: both curve arrays in bin order, and the rounded
    average precision (null without positives)."""
    curve = calibration_curve(pred, by, score, label)
    arrays = curve.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("bin", "fraction_of_positives", "mean_predicted_value"))).alias("_pts")
    )
    arrays = arrays.select(
        *by,
        F.transform("_pts", lambda s: s["fraction_of_positives"]).alias("fraction_of_positives"),
        F.transform("_pts", lambda s: s["mean_predicted_value"]).alias("mean_predicted_value"),
    )
    ranks = ranking_scores(pred, by, score, label).select(*by, round3(F.col("average_precision")).alias("pr_auc_score"))
    return null_safe_join(arrays, ranks, by)


def binned_ranking_scores(pred: DataFrame, by: list[str], bins: int, score: str = "probability", label: str = "label") -> DataFrame:
    """Approximate ROC AUC and average precision from score histograms.

    Scores are counted into ``bins`` equal-width bins of [0, 1]; a group's
    work is a window over at most ``bins`` rows, whatever its size.  Pairs
    inside one bin count one half for ROC AUC, so its error is at most half
    the share of same-bin (positive, negative) pairs.  Average precision
    treats each bin as one threshold.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = pred.groupBy(*by, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    w = Window.partitionBy(*by).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    agg = cum.groupBy(*by).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
    )
    return agg.select(
        *by,
        (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
        F.col("P").cast("bigint").alias("deaths"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )
