"""Model training and scoring queries that use a time-based train/test split."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models import sector, validity
from tickerloom.queries.common import read_search_hits, read_stored
from tickerloom.sources.tables import read_table
from tickerloom.workspace import materialize, generate_folder_path

VALIDITY_TRAINED_BEFORE = dt.datetime(2025, 3, 6, tzinfo=dt.UTC)
SECTORS_TRAINED_BEFORE = dt.date(2024, 10, 1)


def validity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a validity classifier on symbols checked before the cutoff and score later ones."""
    labels = validity.first_verdicts(read_table(spark, data_dir, "symbol_checks"))
    features = validity.symbol_features(read_search_hits(spark, data_dir))
    examples = materialize(features.join(labels, "symbol"), "examples")
    is_training = F.col("labelled_at") < VALIDITY_TRAINED_BEFORE

    model_root = generate_folder_path(spark, "validity-model")
    validity.train(examples.filter(is_training), model_root)
    scored = validity.score(examples.filter(~is_training), model_root)
    scores = materialize(scored.select("symbol", "label", "p_valid"), "scores")
    validity.report_area_under_roc(scores)
    return scores


def sector_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sector classifier on labelled names added before the cutoff and predict the rest."""
    names = materialize(sector.labelled_names(read_stored(spark, data_dir)), "names")
    is_training = F.isnotnull("label") & (F.col("first_added") < SECTORS_TRAINED_BEFORE)

    model_root = generate_folder_path(spark, "sector-model")
    sector.train(names.filter(is_training), model_root)
    predicted = sector.predict(names.filter(~is_training), model_root)
    predictions = materialize(
        predicted.select("long_name", "label", "predicted"), "predictions"
    )
    sector.report_accuracy(predictions)
    return predictions
