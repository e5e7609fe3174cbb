"""Yearly extracts whose columns differ from year to year, as one typed table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens import schemas

#: Dates delivered as text stand as day, month and year.
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


@dataclass(frozen=True)
class YearRules:
    """How a year's extract differs from the declared columns."""

    missing: tuple[str, ...] = ()  #: columns that were not delivered
    renamed: Mapping[str, str] = field(default_factory=dict)  #: declared name: delivered name
    as_text: tuple[str, ...] = ()  #: numbers and dates that were delivered as text


EPISODE_RULES = {
    "1718": YearRules(missing=("procedures",)),
    "1819": YearRules(renamed={"provider": "provider_code"}),
    "1920": YearRules(as_text=("start_age", "admit_date")),
}


def read_text(text: Column, kind: T.DataType) -> Column:
    """A number or date from its text, spaces around it aside; null if the text is neither."""
    text = F.trim(text)
    if isinstance(kind, T.DateType):
        text = F.when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1"))
    return text.try_cast(kind)


def coerce(df: DataFrame, kinds: Mapping[str, T.DataType], cells: str = "unreadable") -> DataFrame:
    """Turn text columns into numbers and dates.

    Cells that cannot be read become null; ``cells`` lists them as (column, text), in the order of ``kinds``.
    """
    read = {c: read_text(F.col(c), kind) for c, kind in kinds.items()}
    failed = [
        F.when(F.col(c).isNotNull() & value.isNull(), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text")))
        for c, value in read.items()
    ]
    none = F.array().cast("array<struct<column: string, text: string>>")
    listed = F.filter(F.array(*failed), lambda cell: cell.isNotNull()) if failed else none
    return df.select("*", listed.alias(cells)).withColumns(read)


def typed_extract(extract: DataFrame, rules: YearRules, schema: T.StructType = schemas.EPISODES) -> DataFrame:
    """One year's extract with the declared columns and ``unreadable``, the cells that could not be read.

    A column that is missing without a rule is an error: silently filled with nulls, it would pass for data.
    """
    delivered = {c: rules.renamed.get(c, c) for c in schema.fieldNames() if c not in rules.missing}
    if lost := [name for name in delivered.values() if name not in extract.columns]:
        raise ValueError(f"the extract lacks the columns {lost}")
    named = extract.select(*(F.col(name).alias(c) for c, name in delivered.items()))
    typed = coerce(named, {f.name: f.dataType for f in schema if f.name in rules.as_text})
    filled = [F.col(f.name).cast(f.dataType) if f.name in delivered else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return typed.select(*filled, "unreadable")


def merge_extracts(extracts: Mapping[str, DataFrame], rules: Mapping[str, YearRules] = EPISODE_RULES, schema: T.StructType = schemas.EPISODES) -> DataFrame:
    """All rows of the yearly ``extracts``, each read by the rules of its year; repeated rows stay."""
    return reduce(DataFrame.unionByName, (typed_extract(df, rules.get(year, YearRules()), schema) for year, df in extracts.items()))


def unreadable_cells(merged: DataFrame, key: str = "episode_id") -> DataFrame:
    """A row for each cell that could not be read: the row's key, the column and its text."""
    return merged.select(key, F.explode("unreadable").alias("cell")).select(key, "cell.column", "cell.text")
