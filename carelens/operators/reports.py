"""Best-run reports and calibration curves from the result logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.curves import parse_number_array


def top_rank(df: DataFrame, keys: list[str], metric: str) -> DataFrame:
    """Rows holding the highest ``metric`` of their ``keys`` group (ties kept)."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc())
    return df.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") == 1)


def restrict(df: DataFrame, strata=None, models=None, model_col: str = "model") -> DataFrame:
    """Keep listed strata and models; ``None`` keeps all."""
    if strata is not None:
        df = df.where(F.col("diag_group").isin(list(strata)))
    if models is not None:
        df = df.where(F.col(model_col).isin(list(models)))
    return df


def pick_one(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def best_scores(score_log: DataFrame, source: str = "ccs_scores", strata=None, models=None, prefix: str = "") -> DataFrame:
    """Best holdout score per model and stratum of one score log.

    Ranks within (model, stratum) by PR AUC, then drops undated rows (so an
    undated best hides its group), then keeps one row: the latest run, then
    the greatest remaining score columns in order.
    """
    rows = score_log.where(F.col("source_table") == source)
    best = top_rank(rows, ["model_name", "diag_group"], "pr_auc_score").where(F.col("date_run").isNotNull())
    best = restrict(best, strata, models, "model_name")
    order = [
        F.col(c).desc()
        for c in ["date_run", "roc_auc_score", "f_score_dead", "precision_dead", "recall_dead", "support_live", "support_dead"]
    ]
    one = pick_one(best, ["model_name", "diag_group"], order)
    return one.select(
        F.concat(F.lit(prefix), F.col("model_name")).alias("model"),
        "diag_group",
        "pr_auc_score",
        "roc_auc_score",
        "f_score_dead",
        "precision_dead",
        "recall_dead",
        "support_live",
        "support_dead",
        "date_run",
        F.col("rank").cast("int").alias("rank"),
    )


def best_calibration(calibration_log: DataFrame, strata=None, models=None, prefix: str = "") -> DataFrame:
    """Every top-scoring calibration row per model and stratum."""
    best = restrict(top_rank(calibration_log, ["model", "diag_group"], "pr_auc_score"), strata, models)
    return best.select(
        F.concat(F.lit(prefix), F.col("model")).alias("model"),
        "diag_group",
        "fraction_of_positives",
        "mean_predicted_value",
        "pr_auc_score",
        "date_run",
        F.col("rank").cast("int").alias("rank"),
    )


def curve_points(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per position of the two printed curves of each row."""
    parsed = df.select(
        *keep,
        F.arrays_zip(
            parse_number_array(F.col("fraction_of_positives")).alias("f"),
            parse_number_array(F.col("mean_predicted_value")).alias("m"),
        ).alias("_z"),
    )
    exploded = parsed.select(*keep, F.posexplode("_z").alias("point", "_p"))
    return exploded.select(
        *keep,
        F.col("point").cast("int").alias("point"),
        F.col("_p")["f"].alias("fraction_of_positives"),
        F.col("_p")["m"].alias("mean_predicted_value"),
    )


def text_order() -> list:
    """Final tie-break of calibration rows: the curve texts, ascending."""
    return [F.col("fraction_of_positives").asc(), F.col("mean_predicted_value").asc()]
