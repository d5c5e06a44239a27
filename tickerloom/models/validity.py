"""Predict from a symbol's search hits whether it will pass validation.

A missing or very low price, a missing name, certain exchanges and certain suffixes (e.g. for
warrants) all suggest an invalid symbol. A logistic regression combines these features.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.operators.picking import first_per_key
from tickerloom.plans.validity import filter_conclusive_checks
from tickerloom.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

# Each feature aggregates the hits of one symbol. String features are categorical and are hashed
# before aggregation, since aggregating strings would force a sort-based aggregate over all hits.
_FEATURES = {
    "log_hits": "ln(count(*))",
    "no_price": "avg(int(price IS NULL))",
    "price_band": "string(floor(log2(max(price))))",
    "no_name": "avg(int(short_name IS NULL OR short_name = ''))",
    "no_exchange": "avg(int(exchange IS NULL OR exchange = ''))",
    "other_type": "avg(int(NOT lower(quote_type) <=> search_type))",
    "venue": "string(min_by(hash(exchange), pos) FILTER (WHERE exchange != ''))",
    "kind": "string(min_by(hash(lower(quote_type)), pos) FILTER (WHERE quote_type != ''))",
    "suffix": "regexp_extract(symbol, '-([A-Za-z]+)', 1)",
    "spoilt": "symbol = '' OR symbol != upper(trim(symbol))",
}
_HASHED_FEATURES = 4_096

# Round scores to mask floating-point noise from the order in which tasks sum their gradients.
_SCORE_DECIMALS = 6


def symbol_features(hits: DataFrame) -> DataFrame:
    """Compute per-symbol features using only search hits."""
    features = [F.expr(sql).alias(name) for name, sql in _FEATURES.items()]
    price = F.col("regular_market_price")
    cleaned = hits.withColumn(
        "price", F.when((price > 0) & (price < float("inf")), price)
    )
    return cleaned.filter("symbol IS NOT NULL").groupBy("symbol").agg(*features)


def first_verdicts(checks: DataFrame) -> DataFrame:
    """Return each symbol's earliest conclusive check result as ``label``, with ``labelled_at``."""
    earliest = first_per_key(
        filter_conclusive_checks(checks),
        ["symbol"],
        ["fetched_at", "pos"],
        ["valid", "fetched_at"],
    )
    return earliest.toDF("symbol", "label", "labelled_at")


def _hash_features(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hasher.transform(features)


def train(examples: DataFrame, model_root: files.Location) -> str:
    """Fit a model to labelled :func:`symbol_features`, publish it and return its path."""
    spark = examples.sparkSession
    # Add one featureless example per class as a prior, so the fit is defined if a class is missing.
    prior = spark.sql("SELECT explode(array(true, false)) AS label")
    training = _hash_features(examples.unionByName(prior, allowMissingColumns=True))
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=50, tol=1e-4
    )
    model = regression.fit(training.selectExpr("features", "double(label) AS label"))
    return VersionedFolder(spark, model_root).publish(model.save)


def score(features: DataFrame, model_root: files.Location) -> DataFrame:
    """Add ``p_valid`` to :func:`symbol_features`, using the latest published model."""
    model_path = VersionedFolder(features.sparkSession, model_root).current()
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(features)
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS)
    return scored.select(*features.columns, probability.alias("p_valid"))


def report_area_under_roc(scored: DataFrame) -> float | None:
    """Log and return the ROC AUC of ``p_valid`` against ``label``; None if a class is missing."""
    auc = None
    if scored.select("label").distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_valid")
        auc = evaluator.evaluate(scored.selectExpr("p_valid", "double(label) AS label"))
    log.info(
        "Validity model: area under the ROC curve %s",
        auc,
        extra={"area_under_roc": auc},
    )
    return auc
