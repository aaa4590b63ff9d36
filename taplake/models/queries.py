"""Queries that train and apply a model. Each takes a SparkSession and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from taplake.models.duration_forecast import forecast_durations, hold_out_last_days
from taplake.models.suspect_records import score_records
from taplake.models.type_classifier import (
    CLASSIFIER_FIELDS,
    build_examples,
    predict_types,
    train_type_model,
)
from taplake.monitoring.durations import ELAPSED, valid_entries
from taplake.plans.conform import get_current_listings
from taplake.sources.dataset import read_bronze, read_table
from taplake.storage.workspace import materialize, new_folder, pruning_steps


def type_classifier(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each listing's reported and predicted brewery type, to impute missing types and flag suspect ones."""
    examples = materialize(
        build_examples(
            get_current_listings(read_bronze(spark, dataset), CLASSIFIER_FIELDS)
        )
    )
    model_path = new_folder(spark, "type-model")
    if train_type_model(examples, model_path):
        predictions = predict_types(examples, model_path)
    else:
        predictions = examples.withColumns(
            {
                "predicted_type": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    return predictions.select("id", "label", "split", "predicted_type", "confidence")


@pruning_steps
def task_duration_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Return actual and predicted task durations for the last week, training on the preceding weeks."""
    entries = materialize(valid_entries(read_table(spark, dataset, "task_timings")))
    return forecast_durations(*hold_out_last_days(entries)).select(
        "entry_id",
        "feed_id",
        "task_name",
        F.col(ELAPSED).alias("actual_seconds"),
        "predicted_seconds",
    )


@pruning_steps
def suspect_record_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank all distinct raw records by outlier score and list the contributing features."""
    return score_records(read_bronze(spark, dataset))
