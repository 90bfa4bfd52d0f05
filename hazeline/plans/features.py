"""Feature engineering jobs: build and update the feature table and derive model inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.columns import FEATURE_COLS, KEY_COLS, LABEL_COL
from hazeline.functions.aqi import air_quality_index
from hazeline.models.data import TrainingData
from hazeline.operators.capping import clip_concentrations
from hazeline.operators.cleaning import aggregate_and_stack
from hazeline.operators.features import (
    changed_features,
    build_future_features,
    model_features,
    raw_features,
)
from hazeline.operators.scoring import TEST, TRAIN, split_by_hash
from hazeline.operators.stations import (
    apply_to_readings,
    apply_per_affected_station,
    deduplicate_observations,
)
from hazeline.session import TASK_ROWS
from hazeline.sources.feature_table import FeatureTable
from hazeline.sources.folders import materialize, short_lived_tables
from hazeline.sources.observation_store import INCOMING, is_added_since
from hazeline.sources.tables import read_table, create_local_dataframe
from hazeline.sources.workspace import Workspace, read_history


def compute_feature_rows(workspace: Workspace, data_dir: str) -> DataFrame:
    """Compute feature rows from the observation history without writing the feature table."""
    return apply_to_readings(workspace.history(data_dir), model_features)


@short_lived_tables()
def current_features(workspace: Workspace, data_dir: str) -> FeatureTable:
    """Return the feature table, building it or syncing it with the observation store as needed.

    Updates are incremental: only stations with new readings are recomputed, and only new or
    changed rows are written.
    """
    table = workspace.feature_table()
    store = workspace.observation_store()
    if not table.exists():
        table.replace(compute_feature_rows(workspace, data_dir))
    elif (synced_commit := table.properties()["store_commit"]) < table.store_commit:
        flagged_df = store.readings().withColumn(
            "is_new", is_added_since(synced_commit)
        )
        table.upsert(
            apply_per_affected_station(
                flagged_df, store.added_since(synced_commit), changed_features
            )
        )
    return table


def materialize_split(df: DataFrame) -> DataFrame:
    """Assign the train/test split and materialize it, as rehashing rows costs more than reading them.

    Capping the records per file keeps later scans evenly partitioned, even if the input is skewed.
    """
    return materialize(
        split_by_hash(df), maxRecordsPerFile=TASK_ROWS.of(df.sparkSession)
    )


def load_training_data(workspace: Workspace, data_dir: str) -> TrainingData:
    """Load train/test data from the up-to-date feature table, or from history if there is none."""
    table = workspace.feature_table()
    if table.exists():
        features = current_features(workspace, data_dir).read()
    else:
        features = compute_feature_rows(workspace, data_dir)
    return TrainingData.of(materialize_split(features), table.store_commit)


def build_training_data(history: DataFrame, store_commit: int = 0) -> TrainingData:
    """Build train/test data from only the given observations."""
    return TrainingData.of(
        materialize_split(apply_to_readings(history, model_features)), store_commit
    )


def exploration_features(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return readings with AQI, calendar and change features, before capping or imputation."""
    return apply_to_readings(read_history(spark, data_dir, work_dir), raw_features)


def build_feature_table(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Clean and cap the observations, derive their features, and replace the feature table."""
    workspace = Workspace(spark, work_dir)
    return workspace.feature_table().replace(compute_feature_rows(workspace, data_dir))


def upsert_feature_table(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest the incoming records, update the feature table, and return the full table.

    Only new or changed rows are written, so a rerun writes nothing.
    ``is_new`` flags the rows that came from ``incoming_records``.
    """
    workspace = Workspace(spark, work_dir)
    current_features(workspace, data_dir)
    store = workspace.started_store(data_dir)
    store.add(read_table(spark, data_dir, "incoming_records"), INCOMING, "record_id")
    table = current_features(workspace, data_dir)
    incoming_df = store.read().filter(F.col("origin") == INCOMING)
    new_keys = incoming_df.select(*KEY_COLS, F.lit(True).alias("is_new"))
    flagged_parts = (
        part.join(new_keys, list(KEY_COLS), "left") for part in table.parts()
    )
    return reduce(DataFrame.union, flagged_parts).fillna({"is_new": False})


def feature_catalog(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """List each feature table column's type, primary key flag, non-null count and description."""
    table = current_features(Workspace(spark, work_dir), data_dir)
    properties = table.properties()
    entries = {
        name: {
            "column_no": F.lit(position),
            "data_type": F.lit(data_type),
            "is_key": F.lit(name in properties["primary_key"]),
            "n_filled": F.count(name),
            "description": F.lit(description),
        }
        for position, (name, (data_type, description)) in enumerate(
            properties["columns"].items(), start=1
        )
    }
    return aggregate_and_stack(table.read(), [], "column_name", entries)


def holdout_split(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return the stored feature table with a deterministic 80/20 train/test split."""
    features = current_features(Workspace(spark, work_dir), data_dir).read()
    return split_by_hash(features).select(
        *KEY_COLS, "data_split", LABEL_COL, *FEATURE_COLS
    )


def label_distribution(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count train and test rows per AQI value after capping, with the cumulative share.

    This shows the target distribution the models learn, such as the spike at the fallback of 500.
    """
    data_split = F.col("data_split")
    n_rows = F.col("train_rows") + F.col("test_rows")
    counts = (
        split_by_hash(deduplicate_observations(read_history(spark, data_dir, work_dir)))
        .withColumns(clip_concentrations())
        .groupBy(air_quality_index().alias(LABEL_COL))
        .agg(
            *(
                F.count_if(data_split == split).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            )
        )
    )
    # AQI has one decimal and ranges from 0 to 500, so these global windows hold at most 5,001 rows.
    share = F.sum(n_rows).over(Window.orderBy(LABEL_COL)) / F.sum(n_rows).over(
        Window.partitionBy()
    )
    return counts.withColumn("cumulative_share", share)


def standardize_features(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Standardize all rows with training means and stddevs, saving those to ``feature_scaling``."""
    workspace = Workspace(spark, work_dir)
    data = load_training_data(workspace, data_dir)
    scaler = data.scaler
    scaling_rows = (
        {"feature_no": position, "feature": name, "mean": mean, "deviation": stddev}
        for position, (name, mean, stddev) in enumerate(
            zip(scaler.names, scaler.means, scaler.deviations), start=1
        )
    )
    schema = "feature_no int, feature string, mean double, deviation double"
    workspace.write_table(
        "feature_scaling", create_local_dataframe(spark, scaling_rows, schema)
    )
    scaled_cols = (expr.alias(f"z_{name}") for name, expr in scaler.scaled().items())
    return data.table.select(*KEY_COLS, "data_split", LABEL_COL, *scaled_cols)


def future_feature_rows(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build model input rows for the three days after each station's latest reading."""
    return apply_to_readings(
        read_history(spark, data_dir, work_dir),
        lambda readings, station_ops: build_future_features(
            model_features(readings, station_ops)
        ),
    ).drop("last_aqi")
