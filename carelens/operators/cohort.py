"""The modelling cohort: eligible episodes with bands, stratum and 30-day label.

The build is one lazy chain.  Filters run first so they reach the parquet
scan; the code map (a fixed-size dimension) is broadcast after a size check;
episode-grain joins (supplement, maternity) and the patient-grain death join
shuffle on their keys.  Null patient keys are spread so they do not pile up
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens import schemas
from carelens.functions import bands
from carelens.operators.joins import bounded_broadcast, spread_null_key

STAGES = ["delivered", "latest", "valid", "providers", "diagnoses", "period", "supplement", "cohort"]


def schema_violations(episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by the declared key columns.

    A row is rejected when its episode key or load timestamp is null, or its
    fiscal year is not four digits naming consecutive years (``1819``).
    Rejected rows carry a ``reject_reason``.
    """
    fy = F.col("fiscal_year")
    fy_ok = fy.rlike(r"^[0-9]{4}\z") & (
        ((F.substring(fy, 1, 2).cast("int") + 1) % 100) == F.substring(fy, 3, 2).cast("int")
    )
    reason = (
        F.when(F.col("episode_id").isNull(), F.lit("episode_id is null"))
        .when(F.col("extract_ts").isNull(), F.lit("extract_ts is null"))
        .when(fy.isNull() | ~fy_ok, F.lit("fiscal_year is not a year pair"))
    )
    tagged = episodes.withColumn("reject_reason", reason)
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def latest_deliveries(episodes: DataFrame) -> DataFrame:
    """Keep each episode's delivery with the greatest ``extract_ts``.

    Copies that share the key and timestamp are identical, so any one may
    survive.  ``row_number() = 1`` lets Spark apply a partial per-partition
    top-1 before the shuffle on ``episode_id``.
    """
    w = Window.partitionBy("episode_id").orderBy(F.col("extract_ts").desc())
    return episodes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def valid_episodes(df: DataFrame) -> DataFrame:
    """Finished episodes admitted after 1935-01-01 with a known provider."""
    return df.where(
        (F.col("episode_status") == 3)
        & (F.col("admit_date") > F.lit(bands.MIN_ADMIT_DATE))
        & F.col("provider").isNotNull()
    )


def without_excluded_providers(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop episodes of listed providers (a null provider is dropped too)."""
    listed = bounded_broadcast(excluded.select("provider").distinct())
    return df.where(F.col("provider").isNotNull()).join(listed, "provider", "left_anti")


def without_diagnosis(df: DataFrame, code: str = "U071") -> DataFrame:
    """Drop episodes whose code string contains ``code`` (or is null)."""
    return df.where(F.col("codes").isNotNull() & ~F.col("codes").contains(code))


def in_reporting_period(df: DataFrame, start=bands.PERIOD_START, end=bands.PERIOD_END) -> DataFrame:
    """Keep discharges from ``start`` to ``end``, both inclusive."""
    return df.where(F.col("discharge_date").between(F.lit(start), F.lit(end)))


def episodes_of_any_period(episodes: DataFrame, excluded: DataFrame) -> DataFrame:
    """Latest deliveries that pass every cohort filter but the reporting period."""
    accepted, _ = schema_violations(episodes)
    return without_diagnosis(without_excluded_providers(valid_episodes(latest_deliveries(accepted)), excluded))


def eligible_episodes(episodes: DataFrame, excluded: DataFrame) -> DataFrame:
    """Latest deliveries that pass every cohort filter."""
    return in_reporting_period(episodes_of_any_period(episodes, excluded))


def join_supplement(df: DataFrame, supplement: DataFrame, columns: tuple = ()) -> DataFrame:
    """Inner join on the episode key: no row drops the episode, two rows double it.
    ``columns`` of the supplement are added."""
    return df.join(supplement.select("episode_id", *columns), "episode_id", "inner")


def join_maternity(df: DataFrame, maternity: DataFrame) -> DataFrame:
    """Add birth weight where a birth record exists; every record adds a row."""
    return df.join(maternity.select("episode_id", "birth_weight"), "episode_id", "left")


def assign_stratum(df: DataFrame, code_map: DataFrame) -> DataFrame:
    """Exact match of the primary code on the (broadcast) code map."""
    dim = bounded_broadcast(code_map.select(F.col("code").alias("_code"), "stratum"))
    return df.join(dim, F.col("primary_code") == F.col("_code"), "left").drop("_code")


def link_deaths(df: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add the date of death to every episode of a patient; every record adds a row."""
    left = df.withColumn("_pid_key", spread_null_key(F.col("patient_id"), F.col("episode_id")))
    right = deaths.select(F.col("patient_id").alias("_pid_key"), "death_date")
    return left.join(right, "_pid_key", "left").drop("_pid_key")


def derive_bands(df: DataFrame) -> DataFrame:
    """Add the banded and recoded columns and the 30-day death label."""
    age = bands.age_band(F.col("start_age"))
    return (
        df.withColumn("age_band", age)
        .withColumn("gender", bands.gender_code(F.col("sex")))
        .withColumn("admission_class", bands.admission_class(F.col("admit_method")))
        .withColumn("admission_month", F.month("admit_date"))
        .withColumn("year_index", bands.year_index(F.col("discharge_date")))
        .withColumn("birthweight_band", bands.birthweight_band(F.col("age_band"), F.col("birth_weight")))
        .withColumn("died", bands.death_label(F.col("admit_date"), F.col("discharge_date"), F.col("death_date")))
    )


def build_cohort(
    episodes: DataFrame,
    supplement: DataFrame,
    maternity: DataFrame,
    code_map: DataFrame,
    excluded: DataFrame,
    deaths: DataFrame,
    extra: tuple = (),
) -> DataFrame:
    """The modelling cohort, one row per eligible episode and join match.
    ``extra`` names columns of the supplement to keep beside the cohort's own."""
    eligible = eligible_episodes(episodes, excluded)
    supplied = join_supplement(eligible, supplement, extra)
    joined = link_deaths(assign_stratum(join_maternity(supplied, maternity), code_map), deaths)
    return derive_bands(joined).select(*schemas.COHORT_COLUMNS, *extra)


def discharged_since_period(episodes: DataFrame, supplement: DataFrame, code_map: DataFrame, excluded: DataFrame) -> DataFrame:
    """Cohort columns of episodes that only their discharge after the reporting period keeps out.

    One row for each episode.  They count to the latest year; births and deaths are not looked
    up, as outcomes are not known yet and no model input depends on a birth weight.
    """
    late = episodes_of_any_period(episodes, excluded).where(F.col("discharge_date") > F.lit(bands.PERIOD_END))
    found = assign_stratum(late.join(supplement, "episode_id", "left_semi"), code_map)
    unknown = found.withColumn("birth_weight", F.lit(None).cast("int")).withColumn("death_date", F.lit(None).cast("date"))
    return derive_bands(unknown).withColumn("year_index", F.lit(1)).select(*schemas.COHORT_COLUMNS)


def first_of_stays(cohort: DataFrame) -> DataFrame:
    """One row for each hospital stay, its first episode, so that a death counts once per stay.
    An episode without a stay number is a stay of its own."""
    alone = F.when(F.col("spell_id").isNull(), F.col("episode_id"))
    order = [
        F.col("episode_order").asc_nulls_last(), F.col("episode_id"), F.col("died").desc(),
        F.col("death_date").asc_nulls_last(), F.col("birth_weight").asc_nulls_last(),
    ]
    ranked = cohort.withColumn("_rank", F.row_number().over(Window.partitionBy("spell_id", alone).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def build_cohort_from(tables, extra: tuple = ()) -> DataFrame:
    """``build_cohort`` over a ``Tables`` accessor."""
    return build_cohort(
        tables.episodes,
        tables.episode_supplement,
        tables.maternity,
        tables.code_map,
        tables.excluded_providers,
        tables.deaths,
        extra,
    )


def stage_counts(
    episodes: DataFrame,
    supplement: DataFrame,
    maternity: DataFrame,
    excluded: DataFrame,
    deaths: DataFrame,
) -> DataFrame:
    """Rows left after each cohort stage, in one pass over the episodes.

    Instead of counting eight lineages, every delivered row is tagged with
    the filters it passes, and the joins are replaced by per-key match
    counts (supplement and maternity per episode, deaths per patient), so
    the row multiplication of each join is a product of counts.  The code
    map has unique codes, so its left join never changes the count.  Rows that
    the schema rejects were delivered, but go no further; all rows are counted from
    the file footers.
    """
    delivered = episodes.count()
    accepted, _ = schema_violations(episodes)
    w = Window.partitionBy("episode_id").orderBy(F.col("extract_ts").desc())
    ranked = accepted.withColumn("_rank", F.row_number().over(w))
    listed = bounded_broadcast(excluded.select(F.col("provider").alias("_listed")).distinct())
    supp_n = supplement.groupBy("episode_id").agg(F.count(F.lit(1)).alias("_n_supp"))
    mat_n = maternity.groupBy("episode_id").agg(F.count(F.lit(1)).alias("_n_mat"))
    death_n = deaths.groupBy(F.col("patient_id").alias("_pid_key")).agg(F.count(F.lit(1)).alias("_n_death"))
    tagged = (
        ranked.join(listed, F.col("provider") == F.col("_listed"), "left")
        .join(supp_n, "episode_id", "left")
        .join(mat_n, "episode_id", "left")
        .withColumn("_pid_key", spread_null_key(F.col("patient_id"), F.col("episode_id")))
        .join(death_n, "_pid_key", "left")
    )
    latest = F.col("_rank") == 1
    valid = latest & (F.col("episode_status") == 3) & (F.col("admit_date") > F.lit(bands.MIN_ADMIT_DATE)) & F.col("provider").isNotNull()
    providers = valid & F.col("_listed").isNull()
    diagnoses = providers & F.col("codes").isNotNull() & ~F.col("codes").contains("U071")
    period = diagnoses & F.col("discharge_date").between(F.lit(bands.PERIOD_START), F.lit(bands.PERIOD_END))
    n_supp = F.coalesce(F.col("_n_supp"), F.lit(0))
    n_cohort = n_supp * F.greatest(F.coalesce(F.col("_n_mat"), F.lit(0)), F.lit(1)) * F.greatest(
        F.coalesce(F.col("_n_death"), F.lit(0)), F.lit(1)
    )
    totals = tagged.agg(
        F.lit(delivered).cast("bigint").alias("delivered"),
        F.count_if(latest).alias("latest"),
        F.count_if(valid).alias("valid"),
        F.count_if(providers).alias("providers"),
        F.count_if(diagnoses).alias("diagnoses"),
        F.count_if(period).alias("period"),
        F.coalesce(F.sum(F.when(period, n_supp)), F.lit(0)).cast("bigint").alias("supplement"),
        F.coalesce(F.sum(F.when(period, n_cohort)), F.lit(0)).cast("bigint").alias("cohort"),
    )
    stack = ", ".join(f"'{s}', {s}" for s in STAGES)
    return totals.selectExpr(f"stack({len(STAGES)}, {stack}) as (stage, rows)")


def mortality_by(cohort: DataFrame, keys: list[str]) -> DataFrame:
    """Episodes, deaths and their ratio per group; null keys form their own groups."""
    return (
        cohort.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("episodes"), F.sum("died").cast("bigint").alias("deaths"))
        .withColumn("mortality", F.col("deaths") / F.col("episodes"))
    )
