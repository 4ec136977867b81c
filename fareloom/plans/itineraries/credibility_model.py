"""Predict the source's credibility flag for tickets where it is missing.

Non-credible fares are mostly data entry errors that are far too high for the distance, so the model
is a logistic regression on log yield and log distance.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    rint,
    when,
)

from fareloom.errors import MissingDataError
from fareloom.functions.numeric import clip
from fareloom.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    resolve_output_dir,
)
from fareloom.sources.filesystem import Folder
from fareloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Log features are centered on these typical values, which are also used to impute nulls.
_TYPICAL_YIELD = 0.15
_TYPICAL_MILES = 2000.0

# Log features are rounded to this grid to bound the size of the aggregated training set.
_GRID_STEP = 0.1
_GRID_LIMIT = 8.0

# Knots of the piecewise linear spline on log yield.
_YIELD_KNOTS = (0.0, 1.0, 2.0)

_FEATURE_SOURCE_COLUMNS = (
    "itin_yield",
    "itin_fare",
    "miles_flown",
    "distance",
    "roundtrip",
)


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))


def _discretize_features() -> dict[str, Column]:
    """Return the discretized feature columns. A missing yield is derived from fare and miles."""
    miles = coalesce(_positive_or_null("miles_flown"), _positive_or_null("distance"))
    fare_per_mile = coalesce(
        _positive_or_null("itin_yield"), _positive_or_null("itin_fare") / miles
    )

    def discretize_log(value: Column, baseline: float) -> Column:
        log_ratio = clip(
            coalesce(F.log(value / baseline), lit(0.0)), -_GRID_LIMIT, _GRID_LIMIT
        )
        return rint(log_ratio / _GRID_STEP) * _GRID_STEP

    return {
        "log_yield": discretize_log(fare_per_mile, _TYPICAL_YIELD),
        "log_miles": discretize_log(miles, _TYPICAL_MILES),
        "one_way": col("roundtrip").eqNullSafe(0).cast("double"),
    }


def _build_feature_vector() -> Column:
    hinge_terms = [greatest(col("log_yield") - knot, lit(0.0)) for knot in _YIELD_KNOTS]
    return array_to_vector(array("log_yield", *hinge_terms, "log_miles", "one_way"))


def train_model(tickets: DataFrame) -> LogisticRegressionModel:
    """Fit a model of the probability that ``dollar_cred`` is 0, using all labeled tickets.

    Tickets are aggregated to counts per grid point in a single pass. The optimizer then iterates
    over those counts (at most 161 * 161 * 4 rows) in a fixed order, so its cost does not grow with
    the number of tickets and its result does not depend on the input partitioning.
    """
    labeled = tickets.filter(col("dollar_cred").isin(0, 1))
    training_columns = _discretize_features() | {
        "label": (1 - col("dollar_cred")).cast("double")
    }
    counts, n_points = materialize_with_count(
        labeled.select(
            "itin_id", *(expr.alias(name) for name, expr in training_columns.items())
        )
        .dropDuplicates(["itin_id"])
        .groupBy(*training_columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(*training_columns)
    )
    if not n_points:
        raise MissingDataError(
            "No ticket with a credibility flag is there to train on."
        )
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    return estimator.fit(counts.withColumn("features", _build_feature_vector()))


def score_tickets(model: LogisticRegressionModel, tickets: DataFrame) -> DataFrame:
    """Return each itinerary's original flag and predicted probability of a non-credible fare."""
    deduplicated = tickets.select(
        "itin_id", "dollar_cred", *_FEATURE_SOURCE_COLUMNS
    ).dropDuplicates(["itin_id"])
    scored = model.transform(
        deduplicated.withColumns(_discretize_features()).withColumn(
            "features", _build_feature_vector()
        )
    )
    credible_probability = vector_to_array(col("probability"))[0]
    return scored.select(
        "itin_id", "dollar_cred", (1 - credible_probability).alias("score")
    )


def compute_roc_auc(scored: DataFrame) -> float:
    """Compute the exact ROC AUC over the labeled tickets in the output of ``score_tickets``."""
    labeled = scored.filter(col("dollar_cred").isin(0, 1))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(labeled.withColumn("label", 1 - col("dollar_cred")))


def run_fare_credibility_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_year: int = 2023,
) -> DataFrame:
    """Train on years before ``first_scored_year``, save a new model version, and score the rest."""
    tickets = read_table(spark, data_dir, "survey_tickets")
    is_scoring_year = col("year") >= first_scored_year
    models_dir = Folder(
        spark, f"{resolve_output_dir(spark, out_dir)}/credibility_model"
    )
    model_path = f"{models_dir.path}/{int(models_dir.find_last('[0-9]*') or 0) + 1:06d}"
    train_model(tickets.filter(~is_scoring_year)).save(model_path)
    scored, metrics = materialize_with_metrics(
        score_tickets(
            LogisticRegressionModel.load(model_path), tickets.filter(is_scoring_year)
        ),
        labels=collect_set("dollar_cred"),
    )
    if {0, 1} <= set(metrics["labels"]):
        log.info(
            "Area under the ROC curve on the scored years: %.4f",
            compute_roc_auc(scored),
        )
    else:
        log.warning(
            "The scored years lack one of the two labels, so accuracy is unknown"
        )
    return scored
