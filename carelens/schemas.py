"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

EPISODES = T.StructType(
    [
        T.StructField("episode_id", T.LongType()),
        T.StructField("fiscal_year", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("spell_id", T.LongType()),
        T.StructField("episode_order", T.IntegerType()),
        T.StructField("episode_status", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("admit_date", T.DateType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("admit_method", T.StringType()),
        T.StructField("start_age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("primary_code", T.StringType()),
        T.StructField("codes", T.StringType()),
        T.StructField("procedures", T.StringType()),
        T.StructField("extract_ts", T.TimestampType()),
    ]
)

EPISODE_SUPPLEMENT = T.StructType(
    [
        T.StructField("episode_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("lsoa_code", T.StringType()),
        T.StructField("imd_decile", T.IntegerType()),
        T.StructField("discharge_method", T.StringType()),
        T.StructField("discharge_destination", T.StringType()),
        T.StructField("admit_source", T.StringType()),
        T.StructField("patient_class", T.StringType()),
    ]
)

MATERNITY = T.StructType(
    [
        T.StructField("episode_id", T.LongType()),
        T.StructField("birth_order", T.IntegerType()),
        T.StructField("birth_weight", T.IntegerType()),
        T.StructField("gestation_weeks", T.IntegerType()),
    ]
)

DEATHS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("death_date", T.DateType()),
        T.StructField("registered_date", T.DateType()),
        T.StructField("underlying_cause", T.StringType()),
    ]
)

CODE_MAP = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("stratum", T.IntegerType()),
    ]
)

CODE_SETS = T.StructType(
    [
        T.StructField("scheme", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("prefix", T.StringType()),
    ]
)

EXCLUDED_PROVIDERS = T.StructType(
    [T.StructField("provider", T.StringType()), T.StructField("reason", T.StringType())]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("pr_auc_score", T.DoubleType()),
        T.StructField("roc_auc_score", T.DoubleType()),
        T.StructField("f_score_live", T.DoubleType()),
        T.StructField("f_score_dead", T.DoubleType()),
        T.StructField("precision_live", T.DoubleType()),
        T.StructField("precision_dead", T.DoubleType()),
        T.StructField("recall_live", T.DoubleType()),
        T.StructField("recall_dead", T.DoubleType()),
        T.StructField("support_live", T.LongType()),
        T.StructField("support_dead", T.LongType()),
        T.StructField("diag_group", T.IntegerType()),
        T.StructField("date_run", T.DateType()),
        T.StructField("source_table", T.StringType()),
    ]
)

CALIBRATION_LOG = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("diag_group", T.IntegerType()),
        T.StructField("fraction_of_positives", T.StringType()),
        T.StructField("mean_predicted_value", T.StringType()),
        T.StructField("pr_auc_score", T.DoubleType()),
        T.StructField("date_run", T.DateType()),
    ]
)

TABLES = {
    "episodes": EPISODES,
    "episode_supplement": EPISODE_SUPPLEMENT,
    "maternity": MATERNITY,
    "deaths": DEATHS,
    "code_map": CODE_MAP,
    "code_sets": CODE_SETS,
    "excluded_providers": EXCLUDED_PROVIDERS,
    "score_log": SCORE_LOG,
    "calibration_log": CALIBRATION_LOG,
}

COHORT_COLUMNS = [
    "episode_id",
    "patient_id",
    "spell_id",
    "episode_order",
    "provider",
    "fiscal_year",
    "admit_date",
    "discharge_date",
    "primary_code",
    "codes",
    "stratum",
    "age_band",
    "gender",
    "admission_class",
    "admission_month",
    "year_index",
    "birth_weight",
    "birthweight_band",
    "death_date",
    "died",
]

FEATURE_BASE_COLUMNS = [
    "episode_id",
    "stratum",
    "spell_id",
    "episode_order",
    "age_band",
    "admission_class",
    "gender",
    "birthweight_band",
    "admission_month",
    "year_index",
    "died",
]

_COHORT_TYPES = {
    "episode_id": T.LongType(),
    "patient_id": T.StringType(),
    "spell_id": T.LongType(),
    "episode_order": T.IntegerType(),
    "provider": T.StringType(),
    "fiscal_year": T.StringType(),
    "admit_date": T.DateType(),
    "discharge_date": T.DateType(),
    "primary_code": T.StringType(),
    "codes": T.StringType(),
    "stratum": T.IntegerType(),
    "age_band": T.IntegerType(),
    "gender": T.IntegerType(),
    "admission_class": T.IntegerType(),
    "admission_month": T.IntegerType(),
    "year_index": T.IntegerType(),
    "birth_weight": T.IntegerType(),
    "birthweight_band": T.IntegerType(),
    "death_date": T.DateType(),
    "died": T.IntegerType(),
}

COHORT = T.StructType([T.StructField(c, _COHORT_TYPES[c]) for c in COHORT_COLUMNS])
