"""Parsing of printed number arrays and display names of logged models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names for reports: (logged text, display text), applied in this order.
MODEL_RENAMES = [
    ("Calib_XGBoost_default", "XGB"),
    ("Calib_LogisticRegression_l1", "Lasso Regression"),
    ("Calib_LogisticRegression_sag", "Ridge Regression"),
    ("Charl", "CG"),
    ("Calib_Dummy", "DummyClassifier"),
]


def parse_number_array(text: Column) -> Column:
    """``[0.  0.5 1. ]`` style text (runs of spaces or newlines, exponents
    allowed) to ``array<double>``."""
    inner = F.regexp_replace(text, r"[\[\]]", " ")
    trimmed = F.regexp_replace(inner, r"^\s+|\s+$", "")
    parts = F.split(trimmed, r"\s+")
    return F.transform(F.filter(parts, lambda s: F.length(s) > 0), lambda s: s.cast("double"))


def display_name(model: Column) -> Column:
    """Apply the report renames in order, each replacing every occurrence."""
    out = model
    for old, new in MODEL_RENAMES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def shortest_decimal(x: Column) -> Column:
    """A double written as the shortest decimal text that reads back to it."""
    return x.cast("string")
