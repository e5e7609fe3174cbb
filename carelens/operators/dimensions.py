"""Validation of the lookup dimensions before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class DimensionError(ValueError):
    """A lookup table failed validation; nothing was written."""


def code_map_problems(code_map: DataFrame) -> dict[str, int]:
    """Counts of the ways the code dimension can be broken, in one pass.

    ``repeated_codes``: codes listed more than once; ``malformed_codes``:
    null codes or codes not four characters long; ``split_categories``:
    categories given two or more different strata.
    """
    per_code = code_map.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    per_cat = code_map.groupBy("category").agg(F.countDistinct("stratum").alias("n_strata"))
    codes = per_code.agg(
        F.count_if(F.col("n") > 1).alias("repeated_codes"),
        F.coalesce(F.sum(F.when(F.col("code").isNull() | (F.length("code") != 4), F.col("n"))), F.lit(0)).alias(
            "malformed_codes"
        ),
    )
    cats = per_cat.agg(F.count_if(F.col("n_strata") > 1).alias("split_categories"))
    a = codes.first()
    b = cats.first()
    return {
        "repeated_codes": int(a["repeated_codes"]),
        "malformed_codes": int(a["malformed_codes"]),
        "split_categories": int(b["split_categories"]),
    }


def validate_code_map(code_map: DataFrame) -> None:
    """Raise ``DimensionError`` if the code map is not a clean dimension."""
    problems = {k: v for k, v in code_map_problems(code_map).items() if v}
    if problems:
        raise DimensionError(f"code map failed validation: {problems}")


def code_set_problems(code_sets: DataFrame) -> dict[str, int]:
    """Counts of inconsistencies in the comorbidity prefix lists.

    ``condition_positions``: conditions with two positions in a scheme;
    ``shared_positions``: positions used by two conditions of a scheme;
    ``position_gaps``: schemes whose positions are not 1..number of
    conditions; ``empty_prefixes``: null or empty prefixes.
    """
    distinct = code_sets.select("scheme", "condition", "position", "prefix").distinct()
    pairs = distinct.select("scheme", "condition", "position").distinct()
    by_condition = pairs.groupBy("scheme", "condition").agg(F.count(F.lit(1)).alias("n"))
    by_position = pairs.groupBy("scheme", "position").agg(F.count(F.lit(1)).alias("n"))
    by_scheme = pairs.groupBy("scheme").agg(
        F.countDistinct("condition").alias("n_conditions"),
        F.countDistinct("position").alias("n_positions"),
        F.min("position").alias("lo"),
        F.max("position").alias("hi"),
        F.count_if(F.col("position").isNull()).alias("null_positions"),
    )
    a = by_condition.agg(F.count_if(F.col("n") > 1).alias("v")).first()["v"]
    b = by_position.agg(F.count_if(F.col("n") > 1).alias("v")).first()["v"]
    gaps = by_scheme.agg(
        F.count_if(
            (F.col("lo") != 1)
            | (F.col("hi") != F.col("n_conditions"))
            | (F.col("n_positions") != F.col("n_conditions"))
            | (F.col("null_positions") > 0)
        ).alias("v")
    ).first()["v"]
    empty = distinct.agg(F.count_if(F.col("prefix").isNull() | (F.length("prefix") == 0)).alias("v")).first()["v"]
    return {
        "condition_positions": int(a),
        "shared_positions": int(b),
        "position_gaps": int(gaps or 0),
        "empty_prefixes": int(empty),
    }


def validate_code_sets(code_sets: DataFrame) -> None:
    """Raise ``DimensionError`` if positions or prefixes are inconsistent."""
    problems = {k: v for k, v in code_set_problems(code_sets).items() if v}
    if problems:
        raise DimensionError(f"code sets failed validation: {problems}")
