"""Comorbidity and diagnosis-category features, and the model design.

A condition (Charlson, Elixhauser) is present when one of its prefixes occurs
anywhere in the episode's code string; a CCS category is present when one of
its four-character codes does.  Both are substring tests against a lookup of
fixed size.  The lookup is laid out as a table addressed by the characters
themselves; one search finds the places of a code string worth looking up, in the same
pass that builds the cohort: no join, no shuffle, and no second scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens import schemas

SCHEMES = ("charlson", "elixhauser", "ccs")
BASE_FEATURES = ["age_band", "birthweight_band", "admission_month", "year_index"]
ONE_HOT = {"admission_class": [1, 2, 3], "gender": [1, 2, 3]}


#: Characters that codes and prefixes are made of.
CODE_CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _numbers(values: np.ndarray) -> Column:
    """A constant array of integers, sent to Spark as one text, which the optimizer turns into numbers once."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<int>")


def with_matches(df: DataFrame, values: dict[str, set[int]], name: str, codes: str = "codes") -> DataFrame:
    """Add ``name``: the sorted distinct values of the keys of ``values`` that occur in the code string.

    Keys have three or four of ``CODE_CHARACTERS``.  Three characters address a cell of a table; the
    cell leads to a row of fourth characters if longer keys start with them.  Null codes match nothing.
    """
    if faulty := [k for k in values if len(k) not in (3, 4) or set(k) - set(CODE_CHARACTERS)]:
        raise ValueError(f"codes must have three or four capital letters or digits: {sorted(faulty)[:5]}")
    base = len(CODE_CHARACTERS)
    cell = {k: sum(CODE_CHARACTERS.index(c) * base ** (2 - i) for i, c in enumerate(k[:3])) for k in values}
    sets = sorted({tuple(sorted(v)) for v in values.values()})
    number = {v: i + 1 for i, v in enumerate(sets)}  # 0 stands for no match
    rows = {c: i + 1 for i, c in enumerate(sorted({cell[k] for k in values if len(k) == 4}))}
    short, row_of, fourth = np.zeros(base**3, np.int32), np.zeros(base**3, np.int32), np.zeros((len(rows) + 1) * base, np.int32)
    row_of[list(rows)] = list(rows.values())
    for key, found in values.items():
        if len(key) == 3:
            short[cell[key]] = number[tuple(sorted(found))]
        else:
            fourth[rows[cell[key]] * base + CODE_CHARACTERS.index(key[3])] = number[tuple(sorted(found))]

    # Every place where three characters start a key, with the next character if it may belong to one.
    following: dict[str, dict[str, set[str]]] = {}
    for key in sorted(values):
        following.setdefault(key[0], {}).setdefault(key[1], set()).add(key[2])
    starts = [f"{a}(?:{'|'.join(b + '[' + ''.join(sorted(c)) + ']' for b, c in then.items())})" for a, then in following.items()]
    pattern = f"(?=((?:{'|'.join(starts)})[0-9A-Z]?))" if starts else "(?=(A))(?!A)"
    places = F.array_distinct(F.regexp_extract_all(F.col(codes), F.lit(pattern), F.lit(1)))

    def hits(place):
        # The characters are digits to the base of 36.
        digits, is_long = F.conv(place, base, 10).cast("int"), F.length(place) == 4
        at = F.when(is_long, F.floor(digits / base).cast("int")).otherwise(digits)
        next_to = F.when(is_long, F.get(_numbers(row_of), at) * base + digits % base)
        return F.array(F.get(_numbers(short), at), F.get(_numbers(fourth), next_to))

    found = F.filter(F.array_distinct(F.flatten(F.transform(places, hits))), lambda n: n > 0)
    listed = F.array(*[F.array(*map(F.lit, v)) for v in sets])
    matched = F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda n: F.get(listed, n - 1)))))
    return df.withColumn(name, F.coalesce(matched, F.array().cast("array<int>")))


def condition_names(code_sets: DataFrame, scheme: str) -> list[str]:
    """Condition names of a scheme ordered by position (a small lookup)."""
    rows = (
        code_sets.where(F.col("scheme") == scheme)
        .select("position", "condition")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [r["condition"] for r in rows]


def ccs_categories(code_map: DataFrame) -> list[int]:
    """All categories of the code map, ascending (a small lookup)."""
    rows = code_map.select("category").distinct().orderBy("category").collect()
    return [r["category"] for r in rows]


def _feature_base(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn("year_index", F.coalesce(F.col("year_index"), F.lit(0)))


def _grouped(rows) -> dict[str, set[int]]:
    values: dict[str, set[int]] = {}
    for key, value in rows:
        values.setdefault(key, set()).add(value)
    return values


def with_conditions(cohort: DataFrame, code_sets: DataFrame, scheme: str, extra: tuple = ()) -> DataFrame:
    """Feature table of a comorbidity scheme: the cohort's model columns and
    ``conditions``, the present conditions once each in position order."""
    names = condition_names(code_sets, scheme)
    prefixes = code_sets.where(F.col("scheme") == scheme).select("prefix", "condition").distinct().collect()  # a small lookup
    values = _grouped((r["prefix"], names.index(r["condition"])) for r in prefixes)
    conditions = F.transform("conditions", lambda k: F.get(F.lit(names), k))
    found = with_matches(_feature_base(cohort), values, "conditions").withColumn("conditions", conditions)
    return found.select(*schemas.FEATURE_BASE_COLUMNS, "conditions", *extra)


def with_categories(cohort: DataFrame, code_map: DataFrame) -> DataFrame:
    """CCS feature table: the cohort's model columns and ``categories``, the
    categories with a code present in the code string, ascending."""
    values = _grouped(code_map.select("code", "category").distinct().collect())  # a dimension of fixed size
    return with_matches(_feature_base(cohort), values, "categories").select(*schemas.FEATURE_BASE_COLUMNS, "categories")


@dataclass(frozen=True)
class FeatureSpace:
    """Ordered model inputs of one scheme.

    ``names`` are the feature names in model order; ``flags`` are the scheme's
    conditions (by position) or CCS categories (ascending) that follow the
    ten base and one-hot columns.
    """

    scheme: str
    flags: tuple

    @property
    def base_names(self) -> list[str]:
        names = list(BASE_FEATURES)
        for column, levels in ONE_HOT.items():
            names += [f"{column}_{k}" for k in levels]
        return names

    @property
    def flag_names(self) -> list[str]:
        if self.scheme == "ccs":
            return [f"CCS_{c}" for c in self.flags]
        return list(self.flags)

    @property
    def names(self) -> list[str]:
        return self.base_names + self.flag_names

    def active_indices(self) -> Column:
        """0-based indices of the features equal to 1, ascending.

        Base columns count when not 0 (null counts as non-zero); one-hot
        columns when equal to their level; flags when listed.
        """
        parts = []
        for i, column in enumerate(BASE_FEATURES):
            parts.append(F.when(~F.col(column).eqNullSafe(0), F.lit(i)))
        offset = len(BASE_FEATURES)
        for column, levels in ONE_HOT.items():
            for level in levels:
                parts.append(F.when(F.col(column) == level, F.lit(offset)))
                offset += 1
        base = F.filter(F.array(*parts), lambda x: x.isNotNull())
        if self.scheme == "ccs":
            lookup = F.lit(list(self.flags))
            flags = F.transform(F.col("categories"), lambda c: F.array_position(lookup, c).cast("int") + (offset - 1))
        else:
            lookup = F.lit(list(self.flags))
            flags = F.transform(F.col("conditions"), lambda c: F.array_position(lookup, c).cast("int") + (offset - 1))
        return F.concat(base, F.array_sort(flags))

    def names_of(self, indices: Column) -> Column:
        lookup = F.lit(self.names)
        return F.transform(indices, lambda i: F.element_at(lookup, i + 1))


def feature_space(scheme: str, code_sets: DataFrame, code_map: DataFrame) -> FeatureSpace:
    if scheme == "ccs":
        return FeatureSpace("ccs", tuple(ccs_categories(code_map)))
    if scheme in ("charlson", "elixhauser"):
        return FeatureSpace(scheme, tuple(condition_names(code_sets, scheme)))
    raise ValueError(f"unknown scheme {scheme!r}; expected one of {SCHEMES}")


def design(features: DataFrame, space: FeatureSpace, extra: tuple = ()) -> DataFrame:
    """Model input per feature row: split, label and active feature indices."""
    return features.select(
        "episode_id",
        "stratum",
        F.when(F.col("year_index") == 1, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.col("died").alias("label"),
        space.active_indices().alias("active_idx"),
        *extra,
    )


def design_matrix(features: DataFrame, space: FeatureSpace) -> DataFrame:
    """Design rows with feature names: episode, stratum, split, label, active."""
    d = design(features, space)
    return d.select("episode_id", "stratum", "split", "label", space.names_of(F.col("active_idx")).alias("active"))


def polynomial_terms(active: Column) -> Column:
    """Degree-two term names of active binary features, no constant: for each
    active f in order, f, then f^2, then 'f g' for every later active g."""
    n = F.size(active)

    def per_feature(f, i):
        later = F.slice(active, i + 2, F.greatest(n - i - 1, F.lit(0)))
        return F.concat(F.array(f, F.concat(f, F.lit("^2"))), F.transform(later, lambda g: F.concat(f, F.lit(" "), g)))

    return F.flatten(F.transform(active, per_feature))
