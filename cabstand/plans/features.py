"""Labels, splits, feature statistics and encodings for the training table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.jobs.datasets import preprocess
from cabstand.models.duration import get_latest_model
from cabstand.models.transformer import TableTransformer
from cabstand.operators import feature_stats
from cabstand.operators.splits import exact_split, train_rows
from cabstand.operators.training_rows import (
    select_features_and_label,
    parse_labels,
    build_labelled_dataset,
)
from cabstand.plans import sql
from cabstand.schemas import (
    DOUBLE,
    FEATURES,
    LABEL,
    LONG,
    STRING,
    SURCHARGE,
    build_schema,
)
from cabstand.session import (
    cached,
    checkpoint,
    new_workspace_path,
    create_small_dataframe,
)
from cabstand.sources.tables import load_table, get_table_path

NUMERIC_COLUMNS = (SURCHARGE, "duration")
NUMERIC_STATS = build_schema(
    feature=STRING, missing_count=LONG, median=DOUBLE, mean=DOUBLE, scale=DOUBLE
)


def _fit_transformer_sql(rows: str, first_slot: int = 2) -> str:
    """Build CTEs that compute ``numeric_stats``, ``slots`` and ``modes`` from the relation ``rows``."""
    return f"""
{sql.TRAINING_ROWS},
numeric_values AS (
    SELECT 'improvement_surcharge' AS feature, improvement_surcharge AS value FROM {rows}
    UNION ALL SELECT 'duration', duration_seconds FROM {rows}
),
numeric_stats AS (
    SELECT feature, count(present) - count(value) AS missing_count, median(value) AS median,
        avg(filled) AS mean, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM (SELECT unnest(['improvement_surcharge', 'duration']) AS feature) LEFT JOIN (
        SELECT *, true AS present, coalesce(value, median(value) OVER (PARTITION BY feature)) AS filled
        FROM numeric_values
    ) USING (feature) GROUP BY feature
),
features AS (
    SELECT unnest(range(6)) AS place,
        unnest(['day', 'pulocationid', 'dolocationid', 'month', 'pickup_hour', 'dropoff_hour']) AS feature
),
categorical_values AS (
    SELECT row_id, unnest(range(6)) AS place,
        unnest([day, pulocationid, dolocationid, month, pickup_hour, dropoff_hour]) AS category
    FROM readings
),
counts AS (
    SELECT place, category, count(*) AS row_count FROM categorical_values
    WHERE row_id IN (SELECT row_id FROM {rows}) GROUP BY ALL
),
slots AS (
    SELECT *, ({first_slot} - 1 + row_number() OVER (ORDER BY place, category))::INT AS slot
    FROM counts WHERE category IS NOT NULL
),
modes AS (
    SELECT place, feature, first(category ORDER BY row_count DESC, category) AS fill_value,
        coalesce(max(row_count), 0) AS fill_count, count(category) AS category_count
    FROM features LEFT JOIN slots USING (place) GROUP BY ALL
),
hot AS (
    SELECT row_id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
        (SELECT {first_slot} + count(*) FROM slots)::INT AS width
    FROM categorical_values given JOIN modes USING (place)
        LEFT JOIN slots ON slots.place = given.place AND slots.category = coalesce(given.category, fill_value)
    GROUP BY row_id
)"""


def _scaled_sql(column: str, feature: str) -> str:
    return f"(SELECT (coalesce({column}, median) - mean) / scale FROM numeric_stats WHERE feature = '{feature}')"


def duration_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each row's duration into seconds, with a status that flags missing or invalid values."""
    return parse_labels(load_table(spark, tables, "training_rows"))


DURATION_SECONDS_SQL = f"""
WITH {sql.TRAINING_ROWS}
SELECT row_id, duration_seconds AS seconds,
    CASE WHEN duration_seconds IS NOT NULL THEN 'ok'
        WHEN coalesce(trim(duration, ' '), '') IN ('', 'NaT') THEN 'missing' ELSE 'invalid' END AS status
FROM readings JOIN training_rows USING (row_id)"""


def exact_size_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return a seeded 70/30 train/test split with an exact test set size."""
    return exact_split(load_table(spark, tables, "training_rows").select("row_id"))


def preprocess_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the preprocessing job and return the train and test sets it writes."""
    return preprocess(
        spark, get_table_path(tables, "training_rows"), new_workspace_path(spark)
    )


PREPROCESS_JOB_SQL = f"WITH {sql.TRAINING_ROWS} SELECT * FROM labelled"


def numeric_feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and the post-imputation mean and scale for surcharge and duration."""
    with cached(_load_numeric_columns(spark, tables)) as df:
        stats = feature_stats.compute_numeric_stats(df, NUMERIC_COLUMNS)
    return create_small_dataframe(
        spark,
        ({"feature": name, **asdict(stats[name])} for name in stats),
        NUMERIC_STATS,
    )


NUMERIC_FEATURE_STATS_SQL = (
    f"WITH {_fit_transformer_sql('readings')} SELECT * FROM numeric_stats"
)


def approx_feature_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate medians for surcharge and duration in a single pass."""
    return feature_stats.compute_approx_medians(
        _load_numeric_columns(spark, tables), NUMERIC_COLUMNS
    )


def categorical_feature_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mode of each categorical feature, used to impute missing values."""
    return feature_stats.compute_category_modes(
        feature_stats.count_categories(load_table(spark, tables, "training_rows"))
    )


CATEGORICAL_FEATURE_MODES_SQL = f"""
WITH {_fit_transformer_sql("readings")}
SELECT feature, fill_value, fill_count, coalesce(row_count, 0) AS missing_count, category_count
FROM modes LEFT JOIN (SELECT * FROM counts WHERE category IS NULL) USING (place)"""


def category_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each category a one-hot index in the feature vector, after the two numeric columns."""
    counts_df = checkpoint(
        feature_stats.count_categories(load_table(spark, tables, "training_rows"))
    )
    return feature_stats.assign_category_slots(counts_df, len(NUMERIC_COLUMNS))


CATEGORY_SLOTS_SQL = f"""
WITH {_fit_transformer_sql("readings")}
SELECT feature, category, slot, row_count FROM slots JOIN features USING (place)"""


def impute_features(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing values in the training table with medians and modes."""
    with cached(
        select_features_and_label(load_table(spark, tables, "training_rows"))
    ) as df:
        return TableTransformer.fit(df, [SURCHARGE, LABEL]).fill(df)


IMPUTE_FEATURES_SQL = f"""
WITH {_fit_transformer_sql("readings")}
SELECT row_id, coalesce(day, fills[1]) AS day, coalesce(pulocationid, fills[2]) AS pulocationid,
    coalesce(dolocationid, fills[3]) AS dolocationid, coalesce(month, fills[4]) AS month,
    coalesce(improvement_surcharge, medians[2]) AS improvement_surcharge,
    coalesce(pickup_hour, fills[5]) AS pickup_hour, coalesce(dropoff_hour, fills[6]) AS dropoff_hour,
    coalesce(duration_seconds, medians[1]) AS duration_seconds
FROM (
    SELECT *, (SELECT list(fill_value ORDER BY place) FROM modes) AS fills,
        (SELECT list(median ORDER BY feature) FROM numeric_stats) AS medians
    FROM readings
)"""


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a transformer on the full table, including the label, then reload it and encode every row.

    For descriptive use only. To avoid leakage, train models on :func:`holdout_feature_vectors` instead.
    """
    path = new_workspace_path(spark)
    with cached(
        select_features_and_label(load_table(spark, tables, "training_rows"))
    ) as df:
        TableTransformer.fit(df, [SURCHARGE, LABEL]).save(path)
    encoded_df = TableTransformer.load(spark, path).encode(df)
    return encoded_df.selectExpr(
        "row_id",
        "scaled[0] AS surcharge_scaled",
        "scaled[1] AS duration_scaled",
        "hot_slots",
        "width",
    )


FEATURE_VECTORS_SQL = f"""
WITH {_fit_transformer_sql("readings")}
SELECT row_id, {_scaled_sql(SURCHARGE, SURCHARGE)} AS surcharge_scaled,
    {_scaled_sql(LABEL, "duration")} AS duration_scaled, hot_slots, width
FROM readings JOIN hot USING (row_id)"""


def holdout_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Encode labelled rows without leakage by fitting only on the train set and excluding the label."""
    labelled_df = build_labelled_dataset(load_table(spark, tables, "training_rows"))
    with cached(train_rows(labelled_df).select(*FEATURES)) as train_df:
        encoded_df = TableTransformer.fit(train_df).encode(labelled_df)
    return encoded_df.selectExpr(
        "row_id", "split", "scaled[0] AS surcharge_scaled", "hot_slots", "width"
    )


HOLDOUT_FEATURE_VECTORS_SQL = f"""
WITH {_fit_transformer_sql("(SELECT * FROM labelled WHERE split = 'train')", first_slot=1)}
SELECT row_id, split, {_scaled_sql(SURCHARGE, SURCHARGE)} AS surcharge_scaled, hot_slots, width
FROM labelled JOIN hot USING (row_id)"""


def saved_transformer_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every row with the transformer from the latest saved model."""
    transformer = get_latest_model(
        load_table(spark, tables, "saved_models")
    ).transformer
    encoded_df = transformer.encode(load_table(spark, tables, "training_rows"))
    return encoded_df.selectExpr(
        "row_id", "scaled[0] AS surcharge_scaled", "hot_slots", "unseen", "width"
    )


SAVED_TRANSFORMER_APPLY_SQL = f"""
WITH model AS (SELECT * FROM saved_models WHERE model_id = {sql.LATEST_MODEL}),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY place, category))::INT AS slot FROM (
        SELECT place, unnest(known) AS category
        FROM (SELECT unnest([1, 2, 3, 4, 6, 7]) AS place, unnest(categories) AS known FROM model)
    )
),
given AS (
    SELECT row_id, improvement_surcharge::DOUBLE AS surcharge, unnest([1, 2, 3, 4, 6, 7]) AS place,
        unnest([day, pulocationid, dolocationid, month, pickup_hour, dropoff_hour]) AS category
    FROM training_rows
),
filled AS (SELECT * REPLACE (coalesce(category, (SELECT fills FROM model)[place]) AS category) FROM given)
SELECT row_id,
    (SELECT (coalesce(surcharge, fills[5]) - surcharge_mean) / surcharge_scale FROM model) AS surcharge_scaled,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
    (6 - count(slot))::INT AS unseen, (SELECT 1 + count(*) FROM slots)::INT AS width
FROM filled LEFT JOIN slots USING (place, category) GROUP BY row_id, surcharge"""


def _load_numeric_columns(spark: SparkSession, tables: str) -> DataFrame:
    df = select_features_and_label(load_table(spark, tables, "training_rows"))
    return df.select(SURCHARGE, F.col(LABEL).alias("duration"))
