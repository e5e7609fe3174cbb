"""Jobs over the feature tables and the code dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators import features as FE
from carelens.plans.cohort_jobs import COHORT_CTE, cohort_frame, table_location
from carelens.sources.tables import Tables, publish

log = logging.getLogger(__name__)


def feature_frame(spark: SparkSession, data_dir: str, scheme: str, cohort: DataFrame | None = None) -> DataFrame:
    """Feature rows of ``scheme`` as a lazy plan over the cohort, or over ``cohort`` if it is at hand."""
    t = Tables(spark, data_dir)
    cohort = cohort_frame(spark, data_dir) if cohort is None else cohort
    if scheme == "ccs":
        return FE.with_categories(cohort, t.code_map)
    return FE.with_conditions(cohort, t.code_sets, scheme)


def _build(spark: SparkSession, data_dir: str, scheme: str, target: str | None) -> DataFrame:
    target = target or table_location(spark, f"features_{scheme}", data_dir)
    frame = feature_frame(spark, data_dir, scheme)
    stored = publish(frame, target)
    log.info("%s feature rows written to %s: %d", scheme, target, stored.count())
    return stored


def build_charlson_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the Charlson feature table (17 conditions) and return it."""
    return _build(spark, data_dir, "charlson", target)


def build_elixhauser_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the Elixhauser feature table (31 conditions) and return it."""
    return _build(spark, data_dir, "elixhauser", target)


def build_ccs_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the CCS feature table (260 categories) and return it."""
    return _build(spark, data_dir, "ccs", target)


def _prevalence(features: DataFrame, column: str, name: str) -> DataFrame:
    # Each row also counts once without a flag, so that one pass finds the size of the stratum too.
    flags = F.concat(F.array(F.lit(None)), F.col(column))
    counts = (
        features.select("stratum", "died", F.explode(flags).alias(name))
        .groupBy("stratum", name)
        .agg(F.count(F.lit(1)).alias("episodes"), F.sum("died").cast("bigint").alias("deaths"))
    )
    rows = F.max(F.when(F.col(name).isNull(), F.col("episodes"))).over(Window.partitionBy("stratum"))
    return counts.withColumn("_n", rows).where(F.col(name).isNotNull()).select(
        "stratum",
        name,
        "episodes",
        "deaths",
        (F.col("episodes") / F.col("_n")).alias("share"),
        (F.col("deaths") / F.col("episodes")).alias("mortality"),
    )


def condition_prevalence_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and mortality of each Charlson condition within every stratum."""
    return _prevalence(feature_frame(spark, data_dir, "charlson"), "conditions", "condition")


def elixhauser_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and mortality of each Elixhauser condition within every stratum."""
    return _prevalence(feature_frame(spark, data_dir, "elixhauser"), "conditions", "condition")


def ccs_category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and mortality of each CCS category within every stratum."""
    return _prevalence(feature_frame(spark, data_dir, "ccs"), "categories", "category")


def mortality_by_charlson_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality of rows with and without each Charlson condition."""
    feats = feature_frame(spark, data_dir, "charlson")
    t = Tables(spark, data_dir)
    names = t.code_sets.where(F.col("scheme") == "charlson").select("condition").distinct()
    # Two counts over all feature rows, read once on the driver.
    total = feats.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("died"), F.lit(0)).alias("deaths")).first()
    with_ = (
        feats.select("died", F.explode("conditions").alias("condition"))
        .groupBy("condition")
        .agg(F.count(F.lit(1)).alias("episodes_with"), F.sum("died").cast("bigint").alias("deaths_with"))
    )
    joined = names.join(with_, "condition", "left").withColumn("_rows", F.lit(int(total["rows"]))).withColumn(
        "_deaths", F.lit(int(total["deaths"]))
    )
    ew = F.coalesce(F.col("episodes_with"), F.lit(0)).cast("bigint")
    dw = F.coalesce(F.col("deaths_with"), F.lit(0)).cast("bigint")
    eo = (F.col("_rows") - ew).cast("bigint")
    do = (F.col("_deaths") - dw).cast("bigint")
    return joined.select(
        "condition",
        ew.alias("episodes_with"),
        dw.alias("deaths_with"),
        F.when(ew > 0, dw / ew).alias("mortality_with"),
        eo.alias("episodes_without"),
        do.alias("deaths_without"),
        F.when(eo > 0, do / eo).alias("mortality_without"),
    )


def design_matrix(spark: SparkSession, data_dir: str, scheme: str = "charlson") -> DataFrame:
    """Per-row model input of a scheme: split, label and active feature names."""
    t = Tables(spark, data_dir)
    space = FE.feature_space(scheme, t.code_sets, t.code_map)
    return FE.design_matrix(feature_frame(spark, data_dir, scheme), space)


def polynomial_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two terms of the Charlson design rows."""
    dm = design_matrix(spark, data_dir, "charlson")
    return dm.select(
        "episode_id",
        "stratum",
        "split",
        "label",
        FE.polynomial_terms(F.col("active")).alias("terms"),
    ).withColumn("n_terms", F.size("terms"))


def category_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of every CCS category (the sets the CCS flags use)."""
    cm = Tables(spark, data_dir).code_map
    return cm.groupBy("category").agg(
        F.concat(F.lit("CCS_"), F.col("category").cast("string")).alias("column_name"),
        F.first("stratum").alias("stratum"),
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.count(F.lit(1)).alias("n_codes"),
    )


def stratum_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and codes of every diagnosis stratum."""
    cm = Tables(spark, data_dir).code_map
    return cm.groupBy("stratum").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.count(F.lit(1)).alias("n_codes"),
    )


# ---------------------------------------------------------------- SQL statements of the same results


def _conditions_cte(scheme: str) -> str:
    return f"""
features AS (
  SELECT c.episode_id, c.stratum, c.spell_id, c.episode_order, c.age_band, c.admission_class, c.gender,
    c.birthweight_band, c.admission_month, coalesce(c.year_index, 0) AS year_index, c.died,
    coalesce((SELECT list(condition ORDER BY position) FROM (
        SELECT DISTINCT s.condition, s.position FROM code_sets s
        WHERE s.scheme = '{scheme}' AND contains(c.codes, s.prefix))), []) AS conditions
  FROM cohort c
)"""


CCS_CTE = """
features AS (
  SELECT c.episode_id, c.stratum, c.spell_id, c.episode_order, c.age_band, c.admission_class, c.gender,
    c.birthweight_band, c.admission_month, coalesce(c.year_index, 0) AS year_index, c.died,
    coalesce((SELECT list(DISTINCT m.category ORDER BY m.category) FROM code_map m
              WHERE contains(c.codes, m.code)), []) AS categories
  FROM cohort c
)"""

CHARLSON_FEATURES_SQL = "WITH " + COHORT_CTE + "," + _conditions_cte("charlson") + " SELECT * FROM features"
ELIXHAUSER_FEATURES_SQL = "WITH " + COHORT_CTE + "," + _conditions_cte("elixhauser") + " SELECT * FROM features"
CCS_FEATURES_SQL = "WITH " + COHORT_CTE + "," + CCS_CTE + " SELECT * FROM features"


def _prevalence_sql(features_cte: str, column: str, name: str) -> str:
    return "WITH " + COHORT_CTE + "," + features_cte + f"""
, totals AS (SELECT stratum, count(*) AS n FROM features GROUP BY stratum)
, flags AS (SELECT stratum, died, unnest({column}) AS {name} FROM features)
, counts AS (SELECT stratum, {name}, count(*) AS episodes, sum(died) AS deaths FROM flags GROUP BY stratum, {name})
SELECT c.stratum, c.{name}, c.episodes, c.deaths, c.episodes / t.n AS share, c.deaths / c.episodes AS mortality
FROM counts c JOIN totals t ON c.stratum IS NOT DISTINCT FROM t.stratum
"""


CHARLSON_PREVALENCE_SQL = _prevalence_sql(_conditions_cte("charlson"), "conditions", "condition")
ELIXHAUSER_PREVALENCE_SQL = _prevalence_sql(_conditions_cte("elixhauser"), "conditions", "condition")
CCS_PREVALENCE_SQL = _prevalence_sql(CCS_CTE, "categories", "category")

CHARLSON_CONDITION_MORTALITY_SQL = "WITH " + COHORT_CTE + "," + _conditions_cte("charlson") + """
, names AS (SELECT DISTINCT condition FROM code_sets WHERE scheme = 'charlson')
, totals AS (SELECT count(*) AS n, coalesce(sum(died), 0) AS d FROM features)
, w AS (SELECT cond AS condition, count(*) AS e, sum(died) AS dd
        FROM (SELECT died, unnest(conditions) AS cond FROM features) GROUP BY cond)
SELECT n.condition, coalesce(w.e, 0) AS episodes_with, coalesce(w.dd, 0) AS deaths_with,
  CASE WHEN coalesce(w.e, 0) > 0 THEN w.dd / w.e END AS mortality_with,
  t.n - coalesce(w.e, 0) AS episodes_without, t.d - coalesce(w.dd, 0) AS deaths_without,
  CASE WHEN t.n - coalesce(w.e, 0) > 0 THEN (t.d - coalesce(w.dd, 0)) / (t.n - coalesce(w.e, 0)) END AS mortality_without
FROM names n CROSS JOIN totals t LEFT JOIN w ON w.condition = n.condition
"""

CATEGORY_CODE_SETS_SQL = """
SELECT category, 'CCS_' || CAST(category AS VARCHAR) AS column_name, any_value(stratum) AS stratum,
  list_sort(list(code)) AS codes, count(*) AS n_codes
FROM code_map GROUP BY category
"""

STRATUM_CODE_LISTS_SQL = """
SELECT stratum, list_sort(list(DISTINCT category)) AS categories, list_sort(list(code)) AS codes, count(*) AS n_codes
FROM code_map GROUP BY stratum
"""
