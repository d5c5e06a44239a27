"""Predict a company's sector from the words in its name.

The model is naive Bayes, stored as a (word, sector, weight) table. Training is an aggregation and
prediction is a join, so neither the vocabulary nor the model has to fit on one machine. Each word's
sector distribution is smoothed towards the class priors, so unobserved (word, sector) pairs have
zero weight and the table stays sparse.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.names import normalize_words
from tickerloom.functions.text import empty_to_null, is_null_or_empty
from tickerloom.operators.joins import splittable_join
from tickerloom.plans.directory import select_equities
from tickerloom.schemas import LONG, STRING, schema_of
from tickerloom.storage.versions import SnapshotTable

log = logging.getLogger(__name__)

# Weight of the class priors, as a pseudocount of names containing the word.
SMOOTHING = 20

# Weights are fixed-point integers so that their sums do not depend on summation order.
_WEIGHT_SCALE = 1_000_000

# Bias token added to every name; its weights are the sectors' log priors.
_EVERY_NAME = ""

_MODEL = schema_of(word=STRING, sector=STRING, weight=LONG)


def labelled_names(stored: DataFrame) -> DataFrame:
    """Return each equity ``long_name`` with its sector as ``label`` and ``first_added``."""
    return (
        select_equities(stored)
        .filter(~is_null_or_empty("long_name"))
        .groupBy("long_name")
        .agg(
            F.min(empty_to_null("sector")).alias("label"),
            F.min("added").alias("first_added"),
        )
    )


def _explode_words() -> Column:
    words = F.split(F.coalesce(normalize_words("long_name"), F.lit(_EVERY_NAME)), " ")
    return F.explode_outer(F.array_union(words, F.lit([_EVERY_NAME]))).alias("word")


def train(names: DataFrame, model_root: files.Location) -> str:
    """Fit a model to the names that have a ``label``, publish it and return its path."""
    examples = names.filter("label IS NOT NULL").withColumnRenamed("label", "sector")
    n_examples = max(examples.count(), 1)
    priors = examples.groupBy("sector").agg((F.count("*") / n_examples).alias("share"))
    counts = (
        examples.select("sector", _explode_words()).groupBy("word", "sector").count()
    )
    weight = F.when(F.col("word") == _EVERY_NAME, F.log("share")).otherwise(
        F.log1p(F.col("count") / (SMOOTHING * F.col("share")))
    )
    model = splittable_join(counts, priors, ["sector"]).withColumn(
        "weight", (weight * _WEIGHT_SCALE).cast("long")
    )
    return SnapshotTable(names.sparkSession, model_root, _MODEL).replace(model)


def predict(names: DataFrame, model_root: files.Location) -> DataFrame:
    """Add ``predicted`` to distinct ``long_name`` values; null only if the model is empty."""
    model = SnapshotTable(names.sparkSession, model_root, _MODEL).read()
    # Key by digest to avoid shuffling the full name once per word.
    keyed = names.withColumn("digest", F.md5("long_name"))
    predictions = (
        splittable_join(keyed.select("digest", _explode_words()), model, ["word"])
        .groupBy("digest", "sector")
        .agg(F.sum("weight").alias("score"))
        .groupBy("digest")
        .agg(F.expr("min_by(sector, struct(-score, sector)) AS predicted"))
    )
    return keyed.join(predictions, "digest", "left").drop("digest")


def report_accuracy(predictions: DataFrame) -> float | None:
    """Log and return the accuracy on labelled names, or None if there are none."""
    accuracy = predictions.selectExpr("avg(int(predicted = label))").first()[0]
    log.info("Sector model: accuracy %s", accuracy, extra={"accuracy": accuracy})
    return accuracy
