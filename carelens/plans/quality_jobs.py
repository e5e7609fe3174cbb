"""Data-quality audits of the episode, supplement and death tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cohort as C
from carelens.operators.joins import bounded_broadcast
from carelens.plans.cohort_jobs import LATEST_EPISODES_SQL
from carelens.sources.tables import Tables

# A well-formed diagnosis code: letter, two digits, then a digit or X.
WELL_FORMED_CODE = r"^[A-Z][0-9]{2}[0-9X]\z"


def latest_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = C.schema_violations(Tables(spark, data_dir).episodes)
    return C.latest_deliveries(accepted)


def unmapped_primary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary codes with no exact match in the code map, with episode counts."""
    codes = bounded_broadcast(Tables(spark, data_dir).code_map.select(F.col("code").alias("primary_code")))
    unmapped = latest_episodes(spark, data_dir).join(codes, "primary_code", "left_anti")
    return unmapped.groupBy("primary_code").agg(F.count(F.lit(1)).alias("episodes"))


def malformed_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code items, split at every comma and kept as written, that are not
    well-formed four-character codes."""
    items = (
        latest_episodes(spark, data_dir)
        .where(F.col("codes").isNotNull())
        .select("episode_id", F.explode(F.split(F.col("codes"), ",", -1)).alias("item"))
        .where(~F.col("item").rlike(WELL_FORMED_CODE))
    )
    per_episode = items.groupBy("item", "episode_id").agg(F.count(F.lit(1)).alias("n"))
    return per_episode.groupBy("item").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("episodes")
    )


def episode_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes delivered more than once, and the columns that changed.

    Distinct rows are counted first (grouping treats nulls as equal), then a
    column changed when its distinct values differ (min != max) or it is null
    in some versions and not in others.
    """
    episodes = Tables(spark, data_dir).episodes
    cols = [f.name for f in schemas.EPISODES.fields]
    versions = episodes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [
        F.sum("_copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("extract_ts").alias("first_extract_ts"),
        F.max("extract_ts").alias("last_extract_ts"),
    ]
    changed = []
    for c in cols:
        if c == "episode_id":
            continue
        flag = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        changed.append(F.when(F.coalesce(flag, F.lit(False)), F.lit(c)))
    aggs.append(F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"))
    per_episode = versions.groupBy("episode_id").agg(*aggs)
    return per_episode.where(F.col("deliveries") >= 2)


def supplement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year: episodes the supplement join would drop or multiply."""
    supp = Tables(spark, data_dir).episode_supplement.groupBy("episode_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = latest_episodes(spark, data_dir).select("episode_id", "fiscal_year").join(supp, "episode_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(n == 0).alias("no_supplement"),
        F.count_if(n >= 2).alias("multi_supplement"),
        F.sum(n).cast("bigint").alias("supplement_rows"),
    )


def death_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with more than one death record."""
    deaths = Tables(spark, data_dir).deaths
    per_patient = deaths.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("death_date").alias("distinct_dates"),
        F.count_if(F.col("death_date").isNull()).alias("null_dates"),
        F.min("death_date").alias("earliest"),
        F.max("death_date").alias("latest"),
    )
    return per_patient.where(F.col("records") >= 2)


# ---------------------------------------------------------------- SQL statements of the same results

UNMAPPED_CODES_SQL = f"""
WITH latest AS ({LATEST_EPISODES_SQL})
SELECT primary_code, count(*) AS episodes FROM latest
WHERE primary_code IS NULL OR primary_code NOT IN (SELECT code FROM code_map)
GROUP BY primary_code
"""

MALFORMED_CODES_SQL = f"""
WITH latest AS ({LATEST_EPISODES_SQL}),
items AS (SELECT episode_id, unnest(string_split(codes, ',')) AS item FROM latest WHERE codes IS NOT NULL)
SELECT item, count(*) AS occurrences, count(DISTINCT episode_id) AS episodes FROM items
WHERE NOT regexp_full_match(item, '[A-Z][0-9]{{2}}[0-9X]')
GROUP BY item
"""

SUPPLEMENT_COVERAGE_SQL = f"""
WITH latest AS ({LATEST_EPISODES_SQL}),
s AS (SELECT episode_id, count(*) AS n FROM episode_supplement GROUP BY episode_id)
SELECT fiscal_year, count(*) AS episodes, count(*) FILTER (WHERE s.n IS NULL) AS no_supplement,
  count(*) FILTER (WHERE s.n >= 2) AS multi_supplement, coalesce(sum(s.n), 0) AS supplement_rows
FROM latest l LEFT JOIN s ON s.episode_id = l.episode_id
GROUP BY fiscal_year
"""

DEATH_CONFLICTS_SQL = """
SELECT patient_id, count(*) AS records, count(DISTINCT death_date) AS distinct_dates,
  count(*) FILTER (WHERE death_date IS NULL) AS null_dates, min(death_date) AS earliest, max(death_date) AS latest
FROM deaths GROUP BY patient_id HAVING count(*) >= 2
"""
