"""Jobs over episodes and the cohort: loading, publishing, building, counting.

Each job takes ``(spark, data_dir)``, reads the input tables of that folder
and returns a DataFrame.  Jobs that publish a table make it the current
version of a table below the session's checkpoint root and return the stored
rows; ``published_table`` finds it again by name.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cohort as C
from carelens.operators import dimensions
from carelens.session import workspace
from carelens.sources.tables import Tables, publish, read_published

log = logging.getLogger(__name__)


def table_location(spark: SparkSession, name: str, data_dir: str) -> str:
    """Location of the published table ``name`` of ``data_dir``, the same in every run."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return workspace(spark, f"{name}-{tag}", fresh=False)


def published_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """What the latest finished run of a job published: ``episodes``, ``cohort``, ``features_ccs``..."""
    return read_published(spark, table_location(spark, name, data_dir))


# ---------------------------------------------------------------- loading


def load_episode_years(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Latest delivery of every episode, written partitioned by fiscal year.

    Rows failing the declared key columns go to a ``rejects`` side table.
    Running the job on its own output returns the same rows.
    """
    target = target or table_location(spark, "episodes", data_dir)
    accepted, rejected = C.schema_violations(Tables(spark, data_dir).episodes)
    publish(rejected, f"{target}-rejects")
    # The declared schema keeps partition values as text: year 0910 is not the number 910.
    return publish(C.latest_deliveries(accepted), target, ["fiscal_year"], schemas.EPISODES)


def publish_code_map(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate the code dimension, then overwrite the published copy."""
    code_map = Tables(spark, data_dir).code_map
    dimensions.validate_code_map(code_map)
    target = target or table_location(spark, "code_map", data_dir)
    return publish(code_map.select("code", "category", "stratum"), target)


def publish_code_sets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate the comorbidity prefix lists, then overwrite their published copy."""
    code_sets = Tables(spark, data_dir).code_sets
    dimensions.validate_code_sets(code_sets)
    target = target or table_location(spark, "code_sets", data_dir)
    return publish(code_sets.select("scheme", "condition", "position", "prefix").distinct(), target)


# ---------------------------------------------------------------- cohort


def cohort_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort as a lazy plan over the input tables (nothing written)."""
    return C.build_cohort_from(Tables(spark, data_dir))


def build_cohort(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and overwrite the cohort table; return the stored rows.

    The written rows are counted from the stored files, so the count audits
    what was written rather than re-running the build.
    """
    target = target or table_location(spark, "cohort", data_dir)
    stored = publish(cohort_frame(spark, data_dir), target, schema=schemas.COHORT)
    written = stored.count()
    log.info("cohort rows written to %s: %d", target, written)
    return stored


def build_spell_cohort(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cohort with one row for each hospital stay and return the stored rows."""
    target = target or table_location(spark, "spell_cohort", data_dir)
    return publish(C.first_of_stays(cohort_frame(spark, data_dir)), target, schema=schemas.COHORT)


def cohort_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cumulative stage of the cohort build."""
    t = Tables(spark, data_dir)
    return C.stage_counts(t.episodes, t.episode_supplement, t.maternity, t.excluded_providers, t.deaths)


def cohort_mortality_by_stratum_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day mortality by diagnosis stratum and year index."""
    return C.mortality_by(cohort_frame(spark, data_dir), ["stratum", "year_index"])


def mortality_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day mortality by age band, gender and admission class."""
    return C.mortality_by(cohort_frame(spark, data_dir), ["age_band", "gender", "admission_class"])


def top_primary_codes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent primary codes of the cohort, with deaths.

    The ranking is a global top-k: Spark keeps the best ``k`` per partition
    before one final merge, so no task sorts the whole cohort.
    """
    cohort = cohort_frame(spark, data_dir)
    counts = cohort.groupBy("primary_code").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("died").cast("bigint").alias("deaths"),
        F.first("stratum", ignorenulls=True).alias("stratum"),
    )
    top = counts.orderBy(F.col("episodes").desc(), F.col("primary_code").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("episodes").desc(), F.col("primary_code").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "primary_code", "stratum", "episodes", "deaths")


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out year sizes of every stratum."""
    cohort = cohort_frame(spark, data_dir)
    test = F.coalesce(F.col("year_index"), F.lit(0)) == 1
    dead = F.col("died") == 1
    return cohort.groupBy("stratum").agg(
        F.count_if(~test).alias("train_rows"),
        F.count_if(~test & dead).alias("train_deaths"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & dead).alias("test_deaths"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

COHORT_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY extract_ts DESC) AS rn
    FROM episodes
    WHERE episode_id IS NOT NULL AND extract_ts IS NOT NULL
      AND regexp_full_match(fiscal_year, '[0-9]{4}')
      AND (CAST(substr(fiscal_year, 1, 2) AS INTEGER) + 1) % 100 = CAST(substr(fiscal_year, 3, 2) AS INTEGER)
  ) WHERE rn = 1
),
eligible AS (
  SELECT * FROM latest
  WHERE episode_status = 3 AND admit_date > DATE '1935-01-01' AND provider IS NOT NULL
    AND provider NOT IN (SELECT provider FROM excluded_providers)
    AND codes IS NOT NULL AND NOT contains(codes, 'U071')
    AND discharge_date BETWEEN DATE '2017-04-01' AND DATE '2020-04-30'
),
joined AS (
  SELECT e.*, m.birth_weight, c.stratum, d.death_date
  FROM eligible e
  JOIN episode_supplement s ON s.episode_id = e.episode_id
  LEFT JOIN maternity m ON m.episode_id = e.episode_id
  LEFT JOIN code_map c ON c.code = e.primary_code
  LEFT JOIN deaths d ON d.patient_id = e.patient_id
),
banded AS (
  SELECT *,
    CASE WHEN start_age BETWEEN 7001 AND 7007 THEN 1
         WHEN start_age BETWEEN 1 AND 4 THEN 2
         WHEN start_age BETWEEN 5 AND 89 THEN CAST(floor(start_age / 5) AS INTEGER) + 2
         WHEN start_age BETWEEN 90 AND 120 THEN 20
         ELSE 21 END AS age_band
  FROM joined
),
cohort AS (
  SELECT episode_id, patient_id, spell_id, episode_order, provider, fiscal_year, admit_date, discharge_date,
    primary_code, codes, stratum, age_band,
    CASE WHEN sex = '1' THEN 1 WHEN sex = '2' THEN 2 WHEN sex IN ('0', '9') THEN 3 END AS gender,
    CASE WHEN admit_method IN ('11', '12', '13') THEN 1
         WHEN admit_method = '99' THEN 2
         WHEN admit_method IN ('21','22','23','24','25','2A','2B','2C','2D','28','31','32','81','82','83','84','89','98') THEN 3
    END AS admission_class,
    CAST(month(admit_date) AS INTEGER) AS admission_month,
    CASE WHEN discharge_date > DATE '2019-04-01' AND discharge_date < DATE '2020-04-30' THEN 1
         WHEN discharge_date > DATE '2018-04-01' AND discharge_date < DATE '2019-04-01' THEN 2
         WHEN discharge_date > DATE '2017-04-01' AND discharge_date < DATE '2018-04-01' THEN 3
    END AS year_index,
    birth_weight,
    CASE WHEN age_band <> 1 THEN 6 WHEN birth_weight IS NULL THEN 5 WHEN birth_weight < 1000 THEN 1
         WHEN birth_weight < 2500 THEN 2 WHEN birth_weight < 4500 THEN 3 ELSE 4 END AS birthweight_band,
    death_date,
    CASE WHEN death_date >= admit_date AND death_date <= discharge_date + INTERVAL 30 DAY THEN 1 ELSE 0 END AS died
  FROM banded
)
"""

COHORT_MORTALITY_SQL = "WITH " + COHORT_CTE + """
SELECT stratum, year_index, count(*) AS episodes, sum(died) AS deaths, sum(died) / count(*) AS mortality
FROM cohort GROUP BY stratum, year_index
"""

BAND_MORTALITY_SQL = "WITH " + COHORT_CTE + """
SELECT age_band, gender, admission_class, count(*) AS episodes, sum(died) AS deaths, sum(died) / count(*) AS mortality
FROM cohort GROUP BY age_band, gender, admission_class
"""

COHORT_SQL = "WITH " + COHORT_CTE + " SELECT * FROM cohort"

HOLDOUT_SIZES_SQL = "WITH " + COHORT_CTE + """
SELECT stratum,
  count(*) FILTER (WHERE coalesce(year_index, 0) <> 1) AS train_rows,
  count(*) FILTER (WHERE coalesce(year_index, 0) <> 1 AND died = 1) AS train_deaths,
  count(*) FILTER (WHERE coalesce(year_index, 0) = 1) AS test_rows,
  count(*) FILTER (WHERE coalesce(year_index, 0) = 1 AND died = 1) AS test_deaths
FROM cohort GROUP BY stratum
"""

TOP_PRIMARY_CODES_SQL = "WITH " + COHORT_CTE + """
, counts AS (
  SELECT primary_code, any_value(stratum) AS stratum, count(*) AS episodes, sum(died) AS deaths
  FROM cohort GROUP BY primary_code
)
SELECT CAST(row_number() OVER (ORDER BY episodes DESC, primary_code ASC NULLS LAST) AS INTEGER) AS rank,
  primary_code, stratum, episodes, deaths
FROM counts ORDER BY episodes DESC, primary_code ASC NULLS LAST LIMIT 20
"""

STAGE_COUNTS_SQL = """
WITH ok AS (
  SELECT * FROM episodes
  WHERE episode_id IS NOT NULL AND extract_ts IS NOT NULL
    AND regexp_full_match(fiscal_year, '[0-9]{4}')
    AND (CAST(substr(fiscal_year, 1, 2) AS INTEGER) + 1) % 100 = CAST(substr(fiscal_year, 3, 2) AS INTEGER)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY extract_ts DESC) AS rn FROM ok
  ) WHERE rn = 1
),
valid AS (SELECT * FROM latest WHERE episode_status = 3 AND admit_date > DATE '1935-01-01' AND provider IS NOT NULL),
providers AS (SELECT * FROM valid WHERE provider NOT IN (SELECT provider FROM excluded_providers)),
diagnoses AS (SELECT * FROM providers WHERE codes IS NOT NULL AND NOT contains(codes, 'U071')),
period AS (SELECT * FROM diagnoses WHERE discharge_date BETWEEN DATE '2017-04-01' AND DATE '2020-04-30'),
supp AS (SELECT p.* FROM period p JOIN episode_supplement s ON s.episode_id = p.episode_id),
final AS (
  SELECT p.episode_id FROM supp p
  LEFT JOIN maternity m ON m.episode_id = p.episode_id
  LEFT JOIN code_map c ON c.code = p.primary_code
  LEFT JOIN deaths d ON d.patient_id = p.patient_id
)
SELECT 'delivered' AS stage, (SELECT count(*) FROM episodes) AS rows
UNION ALL SELECT 'latest', (SELECT count(*) FROM latest)
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)
UNION ALL SELECT 'providers', (SELECT count(*) FROM providers)
UNION ALL SELECT 'diagnoses', (SELECT count(*) FROM diagnoses)
UNION ALL SELECT 'period', (SELECT count(*) FROM period)
UNION ALL SELECT 'supplement', (SELECT count(*) FROM supp)
UNION ALL SELECT 'cohort', (SELECT count(*) FROM final)
"""

LATEST_EPISODES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY extract_ts DESC) AS rn FROM episodes
  WHERE episode_id IS NOT NULL AND extract_ts IS NOT NULL
    AND regexp_full_match(fiscal_year, '[0-9]{4}')
    AND (CAST(substr(fiscal_year, 1, 2) AS INTEGER) + 1) % 100 = CAST(substr(fiscal_year, 3, 2) AS INTEGER)
) WHERE rn = 1
"""

CODE_MAP_SQL = "SELECT code, category, stratum FROM code_map"
CODE_SETS_SQL = "SELECT DISTINCT scheme, condition, position, prefix FROM code_sets"
