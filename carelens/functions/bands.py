"""Column expressions that band and recode episode fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Codes that look numeric (admission method, sex) are
compared as strings, so values like ``2A`` never hit a failing cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Admission method codes by admission class: elective, unknown, emergency.
ELECTIVE_METHODS = ["11", "12", "13"]
UNKNOWN_METHODS = ["99"]
EMERGENCY_METHODS = [
    "21", "22", "23", "24", "25", "2A", "2B", "2C", "2D", "28",
    "31", "32", "81", "82", "83", "84", "89", "98",
]

# Reporting period and the three year-index windows (open intervals).
PERIOD_START = dt.date(2017, 4, 1)
PERIOD_END = dt.date(2020, 4, 30)
YEAR_WINDOWS = [
    (1, dt.date(2019, 4, 1), dt.date(2020, 4, 30)),
    (2, dt.date(2018, 4, 1), dt.date(2019, 4, 1)),
    (3, dt.date(2017, 4, 1), dt.date(2018, 4, 1)),
]
MIN_ADMIT_DATE = dt.date(1935, 1, 1)
DEATH_WINDOW_DAYS = 30


def age_band(age: Column) -> Column:
    """Infant codes 7001-7007 give 1; 1-4 give 2; five-year bands 5-89 give 3-19;
    90-120 give 20; anything else, null and 0 included, gives 21."""
    return (
        F.when(age.between(7001, 7007), F.lit(1))
        .when(age.between(1, 4), F.lit(2))
        .when(age.between(5, 89), (F.floor(age / 5) + 2).cast("int"))
        .when(age.between(90, 120), F.lit(20))
        .otherwise(F.lit(21))
    )


def gender_code(sex: Column) -> Column:
    """'1' gives 1, '2' gives 2, '0' and '9' give 3, anything else null."""
    return (
        F.when(sex == "1", F.lit(1))
        .when(sex == "2", F.lit(2))
        .when(sex.isin("0", "9"), F.lit(3))
        .otherwise(F.lit(None).cast("int"))
    )


def admission_class(method: Column) -> Column:
    """Elective 1, unknown 2, emergency 3, from exact admission method strings."""
    return (
        F.when(method.isin(*ELECTIVE_METHODS), F.lit(1))
        .when(method.isin(*UNKNOWN_METHODS), F.lit(2))
        .when(method.isin(*EMERGENCY_METHODS), F.lit(3))
        .otherwise(F.lit(None).cast("int"))
    )


def year_index(discharge: Column) -> Column:
    """1 for the latest reporting year, 2 and 3 for the two before; the boundary
    dates fall in no window and give null."""
    expr = None
    for index, start, end in YEAR_WINDOWS:
        cond = (discharge > F.lit(start)) & (discharge < F.lit(end))
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr.otherwise(F.lit(None).cast("int"))


def birthweight_band(band_of_age: Column, grams: Column) -> Column:
    """Birth-weight band of infants (age band 1); 6 for everyone else."""
    return (
        F.when(band_of_age != 1, F.lit(6))
        .when(grams.isNull(), F.lit(5))
        .when(grams < 1000, F.lit(1))
        .when(grams < 2500, F.lit(2))
        .when(grams < 4500, F.lit(3))
        .otherwise(F.lit(4))
    )


def death_label(admit: Column, discharge: Column, death: Column, days: int = DEATH_WINDOW_DAYS) -> Column:
    """1 when death falls from admission to ``days`` after discharge, else 0 (never null)."""
    inside = (death >= admit) & (death <= F.date_add(discharge, days))
    return F.when(inside, F.lit(1)).otherwise(F.lit(0))


def round3(x: Column) -> Column:
    """Round to three decimals, halves to even: rint(x * 1000) / 1000."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den as double; ``zero`` (0 by default, or null) when den is 0."""
    fallback = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den.cast("double"))
